"""Estimate the price elasticity of order line quantity for each SKU."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide, total
from tillbook.operators.joins import lookup_join
from tillbook.operators.prices import compute_median_prices
from tillbook.operators.sales import explode_sale_lines
from tillbook.sources.sales import read_sales
from tillbook.storage.workspace import materialize


def estimate_price_elasticities(
    sales: DataFrame, min_lines: int = 30, outlier_factor: int = 3
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each SKU.

    Lines priced above `outlier_factor` times the SKU's median are dropped as data entry errors.
    Identical lines are pre-aggregated so that the median and the fit both run on a small table.
    """
    line_counts = materialize(
        explode_sale_lines(sales)
        .filter(
            F.col("sku").isNotNull() & (F.col("qty") > 0) & (F.col("unit_price") > 0)
        )
        .groupBy("sku", "unit_price", "qty")
        .count()
    )

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(value * F.col("count")), F.sum("count"))

    # Center on the median to avoid precision loss in the sums of squares when prices barely vary.
    x = F.log(safe_divide("unit_price", "usual_price"))
    y = F.log("qty")
    slope = safe_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x),
    )
    slope = F.when(F.min("qty") < F.max("qty"), slope).otherwise(0.0)
    return (
        lookup_join(line_counts, compute_median_prices(line_counts, "count"), ["sku"])
        .filter(F.col("unit_price") <= F.col("usual_price") * outlier_factor)
        .groupBy("sku")
        .agg(
            total("count").alias("line_count"),
            slope.alias("elasticity"),
            (weighted_mean(y) - slope * weighted_mean(F.log("unit_price"))).alias(
                "intercept"
            ),
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
        )
        .filter((F.col("line_count") >= min_lines) & F.col("price_varies"))
        .drop("price_varies")
    )


def sku_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the quantity per order line responds to price for each SKU."""
    return estimate_price_elasticities(read_sales(spark, data_dir))

"""Approximate reports that use bounded-size sketches to avoid the shuffle cost of exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.times import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_week,
)
from tillbook.operators.cleaning import get_accepted_lines
from tillbook.operators.sales import filter_known_cities, filter_valid_timestamps
from tillbook.sources.sales import read_sales
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import resolve_output_dir

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Tracking this many SKUs keeps the frequent-items sketch error below 0.05% of all order lines.
_MAX_TRACKED_SKUS = 6000


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of customers per day and city."""
    return (
        filter_known_cities(filter_valid_timestamps(sales))
        .groupBy(truncate_to_day("created_at").alias("date"), "city")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches by week, month and overall, per city and across cities (null `city`)."""
    period_starts = F.create_map(
        F.lit("week"),
        truncate_to_week("date"),
        F.lit("month"),
        truncate_to_month("date"),
        F.lit("all"),
        F.lit(None),
    )
    period_cols = ["grain", "period_start"]
    return (
        sketches.select("*", F.explode(period_starts).alias(*period_cols))
        .groupingSets([[*period_cols, "city"], period_cols], *period_cols, "city")
        .agg(
            total("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "customers_estimate"
            ),
        )
    )


def estimate_gross_quantiles(
    sales: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate gross order value quantiles per city and across cities (null `city`)."""
    probabilities = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col("gross").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    estimates_by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return (
        filter_known_cities(sales)
        .rollup("city")
        .agg(F.count("*").alias("orders"), estimates.alias("estimates"))
        .select(
            "city",
            "orders",
            F.explode(estimates_by_percent).alias("percent", "gross_estimate"),
        )
        .select("city", "percent", "orders", "gross_estimate")
    )


def find_heavy_hitter_skus(feed: DataFrame) -> DataFrame:
    """Return every SKU with at least 1% of a week's order lines, and none with less than 0.5%."""
    # Use the midpoint of the two thresholds, so the margin to each exceeds the sketch error.
    min_share = 0.0075
    top_skus = F.call_function(
        "approx_top_k",
        F.col("sku"),
        F.lit(int(2 / min_share)),
        F.lit(_MAX_TRACKED_SKUS),
    )
    return (
        get_accepted_lines(feed)
        .filter(F.col("sku").isNotNull())
        .groupBy(truncate_to_week("batch_date").alias("week"))
        .agg(F.count("*").alias("week_lines"), top_skus.alias("top"))
        .select("week", "week_lines", F.inline("top").alias("sku", "lines_estimate"))
        .filter(F.col("lines_estimate") >= F.col("week_lines") * min_share)
        .select("week", "sku", "week_lines", "lines_estimate")
    )


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches to Parquet and merge them to estimate distinct buyers per period."""
    path = f"{resolve_output_dir(spark, output_dir)}/daily_buyer_sketches"
    sketches = daily_buyer_sketches(read_sales(spark, data_dir))
    sketches.write.parquet(path, "overwrite")
    return estimate_distinct_buyers(spark.read.schema(sketches.schema).parquet(path))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, with a bounded rank error."""
    return estimate_gross_quantiles(read_sales(spark, data_dir))


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's most frequently ordered SKUs in bounded memory."""
    return find_heavy_hitter_skus(TableReader(spark, data_dir)["order_feed"])

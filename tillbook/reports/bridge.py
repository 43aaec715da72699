"""Price-volume bridge for each city's week-over-week change in gross revenue."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.days import DateBounds
from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.functions.times import truncate_to_day, truncate_to_week
from tillbook.operators.sales import filter_known_cities, explode_sale_lines
from tillbook.schemas import MONEY
from tillbook.sources.sales import read_sales, read_date_range
from tillbook.storage.sizes import get_shuffle_partitions


def build_price_volume_bridge(sales: DataFrame, date_bounds: DateBounds) -> DataFrame:
    """Decompose each city's weekly change in gross revenue into price, volume and range effects.

    A SKU is comparable if it sold units in both weeks. Its baseline, this week's units at last
    week's average price, separates its `price_effect` from its `volume_effect`. All other SKUs
    make up the `range_effect`. The three effects sum exactly to the total change.
    """
    weekly_sales = (
        explode_sale_lines(
            filter_known_cities(sales).filter(
                truncate_to_day("created_at").between(
                    date_bounds.first, date_bounds.last
                )
            )
        )
        .groupBy("city", "sku", truncate_to_week("created_at").alias("week"))
        .agg(total("qty").alias("units"), total("value").alias("value"))
    )
    is_current = F.col("days_later") == 0
    measures = ("units", "value")
    # Repartition explicitly: Spark sizes tasks by input bytes, but each row here creates up to two
    # aggregation groups.
    week_over_week = (
        weekly_sales.repartition(
            get_shuffle_partitions(sales.sparkSession), "city", "sku"
        )
        .withColumn("days_later", F.explode(F.lit([0, 7])))
        .groupBy("city", "sku", F.date_add("week", "days_later").alias("week"))
        .agg(
            *[total(name, is_current).alias(name) for name in measures],
            *[total(name, ~is_current).alias(f"previous_{name}") for name in measures],
        )
    )
    value = F.col("value")
    previous_value = F.col("previous_value")
    baseline = F.col("base")
    is_comparable = F.col("sku").isNotNull() & (F.least("units", "previous_units") > 0)
    value_at_previous_price = _divide_half_up(
        previous_value * F.col("units"), F.col("previous_units")
    )
    return (
        week_over_week.withColumn(
            "base", F.when(is_comparable, value_at_previous_price)
        )
        .groupBy("city", "week")
        .agg(
            total(previous_value).alias("previous_gross"),
            total(value).alias("gross"),
            total(value - baseline).alias("price_effect"),
            total(baseline - previous_value).alias("volume_effect"),
            total(value - previous_value, baseline.isNull()).alias("range_effect"),
        )
        # Drop the extra week that the 7-day shift adds after all sales. The unpartitioned window
        # is cheap because there is only one row per city and week.
        .withColumn("beyond", F.col("week") == F.max("week").over(Window.partitionBy()))
        .filter(~F.col("beyond"))
        .drop("beyond")
    )


def revenue_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each city's weekly change in gross revenue to price, volume and product range."""
    sales = read_sales(spark, data_dir)
    date_bounds = read_date_range(spark, data_dir)
    return cast_decimals_to_double(build_price_volume_bridge(sales, date_bounds))


def _divide_half_up(amount: Column, divisor: Column) -> Column:
    """Return `amount / divisor` rounded to cents, with ties rounded away from zero.

    Uses integer division because decimal division would round twice.
    """
    cents = F.call_function("div", F.abs(amount) * 200 + divisor, divisor * 2)
    return (
        F.when(amount < 0, -cents).otherwise(cents).cast("decimal(20, 0)") / 100
    ).cast(MONEY)

"""Sales and price reports per SKU."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double, safe_divide, total
from tillbook.functions.times import (
    truncate_to_day,
    parse_iso_timestamp,
    truncate_to_week,
)
from tillbook.operators.prices import priced_lines
from tillbook.operators.sales import (
    filter_known_cities,
    explode_sale_lines,
    filter_valid_timestamps,
)
from tillbook.schemas import LONG
from tillbook.sources.sales import read_net_sales, read_sales
from tillbook.sources.tables import TableReader


def rank_weekly_bestsellers(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` SKUs by gross revenue for each week and city."""
    sales_with_week = filter_known_cities(filter_valid_timestamps(sales)).withColumn(
        "week", truncate_to_week("created_at")
    )
    rank_window = Window.partitionBy("week", "city").orderBy(F.desc("gross"), "sku")
    return (
        explode_sale_lines(sales_with_week)
        .filter(F.col("sku").isNotNull())
        .groupBy("week", "city", "sku")
        .agg(
            total("value").alias("gross"),
            total("qty").alias("units"),
            F.count_distinct("order_id").alias("orders"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "week", "city", F.col("place").cast(LONG), "sku", "gross", "units", "orders"
        )
    )


def compute_sku_net_revenue(net_sales: DataFrame) -> DataFrame:
    """Compute net revenue and refund rate per SKU.

    A sale's refunds are allocated to its lines pro rata by value, or evenly if its gross is not
    positive.
    """
    line_weight = F.when(F.col("gross") > 0, safe_divide("value", "gross")).otherwise(
        1 / F.col("line_count")
    )
    return (
        explode_sale_lines(net_sales)
        .withColumn("refund_share", F.col("refunds_amount") * line_weight)
        .groupBy("sku")
        .agg(
            total("qty").alias("units"),
            total("value").alias("gross"),
            total("refund_share").alias("refunds"),
        )
        .withColumn("net", F.col("gross") + F.col("refunds"))
        .withColumn(
            "refund_rate",
            F.when(F.col("gross") > 0, safe_divide(0 - F.col("refunds"), "gross")),
        )
    )


def build_price_periods(feed: DataFrame) -> DataFrame:
    """Group each SKU's consecutive selling days into periods with the same most frequent price."""
    dated_orders = feed.withColumn(
        "date", truncate_to_day(parse_iso_timestamp("created_at"))
    ).dropna(subset="date")
    daily_prices = (
        priced_lines(dated_orders)
        .groupBy("sku", "date", "unit_price")
        .count()
        .groupBy("sku", "date")
        .agg(
            F.min(F.struct(-F.col("count"), "unit_price"))["unit_price"].alias(
                "unit_price"
            )
        )
    )
    sku_window = Window.partitionBy("sku").orderBy("date")
    price_changed = ~F.col("unit_price").eqNullSafe(F.col("previous_price"))
    return (
        daily_prices.withColumn("previous_price", F.lag("unit_price").over(sku_window))
        .withColumn("period", F.count_if(price_changed).over(sku_window))
        .groupBy("sku", "period")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("unit_price").alias("unit_price"),
            F.count("*").alias("selling_days"),
            F.min_by("previous_price", "date").alias("previous_price"),
        )
        .drop("period")
    )


def top_skus_by_city_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five SKUs of each city and week by gross revenue."""
    return cast_decimals_to_double(rank_weekly_bestsellers(read_sales(spark, data_dir)))


def sku_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue and refund rate per SKU, allocating each order's refunds to its lines."""
    return cast_decimals_to_double(
        compute_sku_net_revenue(read_net_sales(spark, data_dir))
    )


def sku_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each SKU's price history from order lines, as periods of constant price."""
    return cast_decimals_to_double(
        build_price_periods(TableReader(spark, data_dir)["order_feed"])
    )

"""Audit the records that business rules silently drop and the outliers that they miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.baskets import is_paid
from tillbook.functions.money import cast_decimals_to_double, zero_if_null, total
from tillbook.operators.cleaning import FEED_POSITION, accounts, explode_order_lines
from tillbook.operators.joins import hash_lookup_join, lookup_join
from tillbook.operators.prices import priced_lines, compute_median_prices
from tillbook.operators.sales import get_first_paid_orders
from tillbook.sources.tables import TableReader


def summarize_line_dispositions(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate each batch's order lines by the first rule that excludes them, or as `counted`."""
    orders = hash_lookup_join(feed, accounts(customers), ["customer_id"], how="left")
    disposition = (
        F.when(~is_paid().eqNullSafe(True), "unpaid")
        .when(F.col("unit_price") < 0, "negative_price")
        .when(F.col("unit_price").isNull(), "null_price")
        .when(F.col("active_rows").isNull(), "unknown_customer")
        .when(F.col("active_rows") == 0, "inactive_customer")
        .when(F.col("order_id").isNull(), "null_order_id")
        .otherwise("counted")
    )
    return (
        explode_order_lines(orders)
        .groupBy("batch_date", disposition.alias("fate"))
        .agg(
            F.count("*").alias("line_count"),
            total("qty").alias("units"),
            total(F.col("qty") * F.col("unit_price")).alias("line_value"),
        )
    )


def summarize_excluded_customers(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the orders excluded from sales only because their customer has no active row."""
    exclusion_reason = (
        F.when(F.col("customer_id").isNull(), "missing_id")
        .when(F.col("active_rows").isNull(), "unknown")
        .otherwise("inactive")
    )
    return (
        get_first_paid_orders(feed, accounts(customers))
        .filter(zero_if_null("active_rows") == 0)
        .groupBy("customer_id", exclusion_reason.alias("cause"))
        .agg(
            F.count("*").alias("orders"),
            total("gross").alias("gross"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
    )


def find_price_outliers(
    feed: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return paid lines priced more than `factor` times above or below their SKU's median."""
    lines = priced_lines(feed)
    median_prices = compute_median_prices(lines).filter(
        F.col("priced_lines") >= min_lines
    )
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    too_high = price > median_price * factor
    too_low = price * factor < median_price
    direction = F.when(too_high, "high").when(too_low, "low")
    position_cols = [*FEED_POSITION, "item_pos"]
    return (
        lookup_join(lines, median_prices, ["sku"])
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .select(
            *position_cols, "order_id", "sku", "unit_price", "usual_price", "direction"
        )
    )


def line_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each batch's lines count as revenue and how many each rule excludes."""
    tables = TableReader(spark, data_dir)
    return cast_decimals_to_double(
        summarize_line_dispositions(tables["order_feed"], tables["customers"])
    )


def excluded_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paid revenue excluded because its customer is missing, unknown or inactive."""
    tables = TableReader(spark, data_dir)
    return cast_decimals_to_double(
        summarize_excluded_customers(tables["order_feed"], tables["customers"])
    )


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag positive prices far from the SKU median, which the negative-price rule does not catch."""
    return cast_decimals_to_double(
        find_price_outliers(TableReader(spark, data_dir)["order_feed"])
    )

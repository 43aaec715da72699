"""Detect duplicate orders and refunds, whether they share an id or were resubmitted with a new one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.baskets import basket_value, is_accepted, is_paid
from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.functions.times import seconds_between
from tillbook.operators.cleaning import (
    ORDER_KEY,
    get_active_accounts,
    drop_null_order_ids,
    paid_orders,
)
from tillbook.operators.joins import hash_lookup_join
from tillbook.operators.sales import filter_valid_timestamps
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.schemas import LONG
from tillbook.sources.sales import read_sales
from tillbook.sources.tables import TableReader

COMPARED_FIELDS = ("customer_id", "channel", "created_at", "payment_status", "items")


def compute_duplicate_revenue(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Attribute each batch's published gross to original orders and to duplicates.

    Duplicates are split into orders repeated within a file, orders repeated in a later file, and
    join fan-out from duplicate customer rows.
    """
    orders = hash_lookup_join(
        drop_null_order_ids(paid_orders(feed)).withColumn(
            "value", basket_value(is_accepted)
        ),
        get_active_accounts(customers),
        on=["customer_id"],
        how="left",
    )
    order_value = F.when(F.col("active_rows") > 0, F.col("value")).otherwise(0)
    first_batch_date = F.min("batch_date").over(Window.partitionBy("order_id"))
    order_batch_totals = (
        orders.groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min_by(order_value, "order_pos").alias("leading_value"),
            total(order_value).alias("value"),
            total(order_value * F.col("active_rows")).alias("published"),
        )
        .withColumn("seen_before", F.col("batch_date") > first_batch_date)
    )
    return order_batch_totals.groupBy("batch_date").agg(
        total(F.col("copies") - 1).alias("same_file_copies"),
        F.count_if("seen_before").alias("later_file_copies"),
        total("leading_value", ~F.col("seen_before")).alias("first_gross"),
        total(F.col("value") - F.col("leading_value")).alias("same_file_gross"),
        total("leading_value", F.col("seen_before")).alias("later_file_gross"),
        total(F.col("published") - F.col("value")).alias("customer_repeat_gross"),
        total("published").alias("published_gross"),
    )


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Return one row per duplicated order id, listing the fields with conflicting values.

    A field conflicts if its min and max differ, which takes constant memory per group. Values are
    wrapped in a struct so that min and max do not skip nulls.
    """
    differing_fields = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in COMPARED_FIELDS
    ]
    return (
        drop_null_order_ids(feed)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(is_paid()).alias("paid_copies"),
            F.size(F.collect_set("batch_date")).cast(LONG).alias("files"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .filter(F.col("copies") > 1)
    )


def find_duplicate_sales(sales: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Return sales in which a customer repeats an identical basket within `max_gap_seconds`."""
    baskets = filter_valid_timestamps(sales).select(
        "order_id",
        "customer_id",
        "created_at",
        "gross",
        F.sort_array("items").alias("basket"),
    )
    sort_cols = ["created_at", "order_id"]
    gap_seconds = seconds_between("previous_created_at", "created_at").cast(LONG)
    return (
        with_running_totals_and_lags(
            baskets, ["customer_id", "basket"], sort_cols, previous=sort_cols
        )
        .withColumn("gap_seconds", gap_seconds)
        .filter(F.col("gap_seconds") <= max_gap_seconds)
        .select(
            "order_id",
            "previous_order_id",
            "customer_id",
            "created_at",
            "gap_seconds",
            "gross",
        )
    )


def find_duplicate_refunds(refunds: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Return refunds that repeat an order and amount under another id within `max_gap_seconds`."""
    valid_refunds = (
        refunds.select("refund_id", "order_id", "amount", "created_at")
        .dropna()
        .distinct()
    )
    sort_cols = ["created_at", "refund_id"]
    return (
        with_running_totals_and_lags(
            valid_refunds, ["order_id", "amount"], sort_cols, previous=sort_cols
        )
        .withColumn("gap_seconds", seconds_between("previous_created_at", "created_at"))
        .filter(F.col("gap_seconds") <= max_gap_seconds)
        .filter(F.col("previous_refund_id") != F.col("refund_id"))
        .select(*valid_refunds.columns, "previous_refund_id", "gap_seconds")
    )


def duplicate_order_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's published gross revenue comes from duplicates."""
    tables = TableReader(spark, data_dir)
    return cast_decimals_to_double(
        compute_duplicate_revenue(tables["order_feed"], tables["customers"])
    )


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated orders and the fields on which their records conflict."""
    return find_duplicate_conflicts(TableReader(spark, data_dir)["order_feed"])


def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baskets that were probably paid twice under different order ids."""
    return cast_decimals_to_double(find_duplicate_sales(read_sales(spark, data_dir)))


def duplicate_refund_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that were probably issued twice under different refund ids."""
    return cast_decimals_to_double(
        find_duplicate_refunds(TableReader(spark, data_dir)["refunds"])
    )

"""Reconcile the refund history against the orders and the published figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.baskets import has_accepted_item, is_paid
from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.functions.times import truncate_to_day
from tillbook.operators.cleaning import get_active_accounts, drop_null_order_ids
from tillbook.operators.joins import hash_lookup_join
from tillbook.operators.revenue import filter_refunds_by_orders
from tillbook.operators.sales import with_refunds
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.sources.sales import read_sales
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import materialize


def reconcile_refunds(
    feed: DataFrame, customers: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Aggregate daily refunds by outcome: booked once, booked repeatedly, or the reason if never.

    The consolidation books a refund once for every daily batch that adds its order to the history.
    """
    orders = hash_lookup_join(
        drop_null_order_ids(feed).withColumn(
            "billable", is_paid() & has_accepted_item()
        ),
        get_active_accounts(customers),
        on=["customer_id"],
        how="left",
    )
    booking_date = F.when(
        F.col("billable") & (F.col("active_rows") > 0), F.col("batch_date")
    )
    order_bookings = orders.groupBy("order_id").agg(
        F.count_if(is_paid()).alias("paid_rows"),
        F.count_distinct(booking_date).alias("bookings"),
    )
    daily_refunds = refunds.groupBy(
        "order_id", truncate_to_day("created_at").alias("refund_date")
    ).agg(F.count("*").alias("refund_rows"), total("amount").alias("amount"))
    outcome = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("paid_rows").isNull(), "unknown_order")
        .when(F.col("paid_rows") == 0, "unpaid_order")
        .when(F.col("bookings") == 0, "excluded_order")
        .when(F.col("bookings") == 1, "booked_once")
        .otherwise("booked_repeatedly")
    )
    return (
        daily_refunds.join(order_bookings, "order_id", "left")
        .groupBy("refund_date", outcome.alias("outcome"))
        .agg(
            total("refund_rows").alias("refund_rows"),
            total("amount").alias("amount"),
            total(F.col("amount") * F.col("bookings")).alias("booked_amount"),
        )
    )


def find_over_refunded_sales(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return refunded sales with negative net revenue and when their balance first went negative."""
    over_refunded = materialize(
        with_refunds(sales, refunds)
        .filter((F.col("refund_rows") > 0) & (F.col("net") < 0))
        .select("order_id", "customer_id", "gross", "refund_rows", "net")
    )
    refunds_by_timestamp = (
        refunds.dropna(subset=["order_id", "created_at"])
        .groupBy("order_id", "created_at")
        .agg(total("amount").alias("amount"))
    )
    # The gross row has a null timestamp, so it sorts first and acts as the opening balance.
    transactions = filter_refunds_by_orders(
        refunds_by_timestamp, over_refunded
    ).unionByName(
        over_refunded.select("order_id", F.col("gross").alias("amount")),
        allowMissingColumns=True,
    )
    first_negative = (
        with_running_totals_and_lags(
            transactions, ["order_id"], ["created_at"], running={"balance": "amount"}
        )
        .filter(F.col("balance") < 0)
        .groupBy("order_id")
        .agg(F.min("created_at").alias("negative_since"))
    )
    return over_refunded.join(first_negative, "order_id", "left")


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the refunds with the published figures: booked once, repeatedly or never."""
    tables = TableReader(spark, data_dir)
    outcomes = reconcile_refunds(
        tables["order_feed"], tables["customers"], tables["refunds"]
    )
    return cast_decimals_to_double(outcomes)


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose refunds exceed their gross revenue, and when the balance went negative."""
    refunds = TableReader(spark, data_dir)["refunds"]
    return cast_decimals_to_double(
        find_over_refunded_sales(read_sales(spark, data_dir), refunds)
    )

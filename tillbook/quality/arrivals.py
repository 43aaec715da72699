"""Measure late-arriving orders and payment status transitions across daily files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.baskets import is_paid
from tillbook.functions.money import safe_divide
from tillbook.functions.times import truncate_to_day, parse_iso_timestamp
from tillbook.operators.cleaning import FEED_POSITION, first_rows, drop_null_order_ids
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.schemas import LONG
from tillbook.sources.tables import TableReader


def count_status_transitions(feed: DataFrame) -> DataFrame:
    """Count transitions between consecutive records of an order, grouped by from and to status."""
    state = F.struct("batch_date", "payment_status").alias("state")
    order_states = drop_null_order_ids(feed).select("order_id", *FEED_POSITION, state)
    lagged_states = with_running_totals_and_lags(
        order_states, ["order_id"], FEED_POSITION, previous=["state"]
    )
    elapsed_days = F.datediff("batch_date", "previous_state.batch_date")
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        lagged_states.filter(F.col("previous_state").isNotNull())
        .groupBy(
            F.col("previous_state.payment_status").alias("from_status"),
            F.col("state.payment_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("order_id").alias("orders"),
            F.count_if(elapsed_days > 0).alias("across_files"),
            F.avg(elapsed_days).alias("mean_days"),
        )
        .withColumn("share", safe_divide("transitions", from_status_total))
    )


def count_arrival_lags(feed: DataFrame) -> DataFrame:
    """Count orders by order date and the lag in days until their first record arrived."""
    orders = drop_null_order_ids(feed).select(
        "order_id",
        *FEED_POSITION,
        truncate_to_day(parse_iso_timestamp("created_at")).alias("order_date"),
        is_paid().alias("paid"),
    )
    date_window = Window.partitionBy("order_date")
    cumulative_orders = F.sum("orders").over(date_window.orderBy("lag_days"))
    return (
        first_rows(orders, ["order_id"], FEED_POSITION)
        .filter(F.col("order_date").isNotNull())
        .groupBy(
            "order_date",
            F.datediff("batch_date", "order_date").cast(LONG).alias("lag_days"),
        )
        .agg(F.count("*").alias("orders"), F.count_if("paid").alias("paid_orders"))
        .withColumn(
            "cumulative_share",
            safe_divide(cumulative_orders, F.sum("orders").over(date_window)),
        )
    )


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment status transitions and their mean duration in days."""
    return count_status_transitions(TableReader(spark, data_dir)["order_feed"])


def late_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order date's completeness by arrival lag, to help decide when to finalize it."""
    return count_arrival_lags(TableReader(spark, data_dir)["order_feed"])

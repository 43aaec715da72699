"""Reports on refund amounts and timing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.functions.text import normalize_text
from tillbook.functions.times import (
    truncate_to_day,
    parse_iso_timestamp,
    seconds_between,
)
from tillbook.operators.cleaning import drop_null_order_ids
from tillbook.operators.joins import lookup_join
from tillbook.operators.quantiles import percentile, compute_cumulative_counts
from tillbook.operators.sales import filter_valid_timestamps
from tillbook.schemas import MONEY
from tillbook.sources.sales import read_sales
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import materialize

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_WEEK = 7 * 24 * _SECONDS_PER_HOUR


def build_booking_bridge(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return daily gross, refunds by order date and by refund date, and the timing balance.

    Refunds with a null timestamp are booked on the order date.
    """

    def build_posting(
        day: Column, gross: Column | int, accrued: Column | int, paid: Column | int
    ) -> Column:
        amounts = {
            "gross": gross,
            "refunds_by_order_date": accrued,
            "refunds_by_refund_date": paid,
        }
        fields = [
            F.lit(amount).cast(MONEY).alias(name) for name, amount in amounts.items()
        ]
        return F.struct(day.alias("date"), *fields)

    # Pre-aggregate so each order's list has one entry per day, regardless of its refund count.
    order_refunds = (
        drop_null_order_ids(refunds)
        .groupBy("order_id", truncate_to_day("created_at").alias("day"))
        .agg(total("amount").alias("amount"))
        .groupBy("order_id")
        .agg(
            total("amount").alias("owed"),
            F.collect_list(F.struct("day", "amount")).alias("paid"),
        )
    )
    order_date = truncate_to_day("created_at")
    refund_postings = F.transform(
        "paid",
        lambda refund: build_posting(
            F.coalesce(refund["day"], order_date), 0, 0, refund["amount"]
        ),
    )
    sale_posting = build_posting(order_date, F.col("gross"), F.col("owed"), 0)
    postings = (
        filter_valid_timestamps(sales)
        .join(order_refunds, "order_id", "left")
        .select(
            F.inline(
                F.array_append(F.coalesce(refund_postings, F.array()), sale_posting)
            )
        )
    )
    timing_difference = F.col("refunds_by_order_date") - F.col("refunds_by_refund_date")
    return (
        postings.groupBy("date")
        .agg(*[total(name).alias(name) for name in postings.columns[1:]])
        .withColumn("cash_net", F.col("gross") + F.col("refunds_by_refund_date"))
        # An unpartitioned window is safe here because there is only one row per day.
        .withColumn(
            "timing_balance", F.sum(timing_difference).over(Window.orderBy("date"))
        )
    )


def summarize_refund_reasons(refunds: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate row counts, order counts, amounts and order-to-refund delays by refund reason."""
    order_timestamps = (
        drop_null_order_ids(feed)
        .groupBy("order_id")
        .agg(F.min(parse_iso_timestamp("created_at")).alias("ordered_at"))
    )
    reason = F.coalesce(normalize_text("reason"), F.lit("unknown")).alias("reason")
    refund_totals = refunds.groupBy("order_id", reason, "created_at").agg(
        F.count("*").alias("rows"), total("amount").alias("amount")
    )
    delays = materialize(
        lookup_join(refund_totals, order_timestamps, ["order_id"], how="left")
        .withColumn("delay", seconds_between("ordered_at", "created_at"))
        .drop("ordered_at", "created_at")
    )
    medians = (
        compute_cumulative_counts(delays, ["reason"], "delay", weight="rows")
        .groupBy("reason")
        .agg((percentile(50) / _SECONDS_PER_HOUR).alias("median_hours"))
    )
    return (
        delays.groupBy("reason")
        .agg(
            total("rows").alias("refund_rows"),
            F.count_distinct("order_id").alias("orders"),
            total("amount").alias("amount"),
            total("rows", F.col("delay").isNotNull()).alias("timed_rows"),
            total("rows", F.col("delay") > _SECONDS_PER_WEEK).alias("after_7_days"),
        )
        .join(medians, "reason", "left")
    )


def revenue_by_booking_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily accrual-basis revenue (refunds on the order date) to cash-basis revenue."""
    refunds = TableReader(spark, data_dir)["refunds"]
    return cast_decimals_to_double(
        build_booking_bridge(read_sales(spark, data_dir), refunds)
    )


def refund_reason_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the refunded amount and order-to-refund delay for each refund reason."""
    tables = TableReader(spark, data_dir)
    return cast_decimals_to_double(
        summarize_refund_reasons(tables["refunds"], tables["order_feed"])
    )

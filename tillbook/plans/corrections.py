"""Correct the history tables in place for late-arriving refunds and resent daily files.

Both merges compare stored rows with expected rows and rewrite only the partitions that differ, so
they are idempotent and can be rerun to complete an interrupted merge. Delivered CSV files are not
updated; to redeliver a day, consolidate it in replace mode.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook.days import collect_distinct_days
from tillbook.functions.money import cast_decimals_to_double, zero_if_null, total
from tillbook.functions.times import truncate_to_day
from tillbook.operators.cleaning import ORDER_KEY, drop_null_order_ids
from tillbook.operators.revenue import (
    ORDER_ATTRIBUTES,
    SUMMARY_KEY,
    daily_summary,
    compute_order_totals,
    refund_totals,
    with_net_revenue,
)
from tillbook.plans.consolidation import DuplicatePolicy, clean_orders
from tillbook.plans.outputs import Outputs
from tillbook.schemas import LONG, MONEY, ORDERS_CLEAN
from tillbook.sources.inputs import Inputs, read_inputs
from tillbook.storage.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

# The scheduled run for a daily file starts at this time on the following day.
RUN_TIME_OFFSET = timedelta(hours=6)
_LATE_REFUND_COLUMNS = ("late_refunds", "late_amount")


def aggregate_refunds_by_first_run(refunds: DataFrame) -> DataFrame:
    """Aggregate the refund count (`rows`) and `amount` by order and `seen_from`.

    `seen_from` is the earliest batch date whose run includes the refund, or null if the refund has
    no timestamp. This yields at most one row per order and day, regardless of the refund count.
    """
    seen_from = truncate_to_day(
        F.col("created_at") - F.lit(RUN_TIME_OFFSET + timedelta(microseconds=1))
    )
    return (
        drop_null_order_ids(refunds)
        .groupBy("order_id", seen_from.alias("seen_from"))
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    )


def with_late_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add `known_amount` (refunds as of the scheduled run), `late_refunds` and `late_amount`.

    Daily refund totals are summed from an array in each order's row. Grouping after the join would
    hold all of a task's orders, with all their columns, in a hash table.
    """
    refund_days = (
        aggregate_refunds_by_first_run(refunds)
        .groupBy("order_id")
        .agg(
            F.collect_list(F.struct("seen_from", "rows", "amount")).alias("refund_days")
        )
    )

    def is_late(refund_day: Column) -> Column:
        return F.coalesce(refund_day["seen_from"] > F.col("batch_date"), F.lit(False))

    def sum_array(values: Column, data_type: DataType) -> Column:
        zero = F.lit(0).cast(data_type)
        return zero_if_null(
            F.aggregate(values, zero, lambda acc, x: acc + zero_if_null(x))
        )

    late = F.filter("refund_days", is_late)
    on_time = F.filter("refund_days", lambda refund_day: ~is_late(refund_day))
    return orders.join(refund_days, "order_id", "left").select(
        *orders.columns,
        sum_array(on_time["amount"], MONEY).alias("known_amount"),
        sum_array(late["rows"], LONG).alias("late_refunds"),
        sum_array(late["amount"], MONEY).alias("late_amount"),
    )


def restate_refunds(outputs: Outputs, refunds: DataFrame) -> list[date]:
    """Reconcile the history tables with the full refund history and return the changed days."""
    outputs.order_updates.recover()
    current_totals = refund_totals(refunds).select(
        "order_id", F.col("refunds_amount").alias("current")
    )
    joined = outputs.orders_clean.read().join(current_totals, "order_id", "left")
    days = collect_distinct_days(
        joined.filter(F.col("refunds_amount") != zero_if_null("current"))
    )
    if days:
        stale_orders = outputs.orders_clean.read(days).join(
            current_totals, "order_id", "left"
        )
        _rewrite_history(
            outputs, with_net_revenue(stale_orders, F.col("current")), days
        )
        logger.info(
            "Restated the refunds of %d day(s) in %s", len(days), outputs.folder
        )
    return days


def order_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per changed order, with its key, `action`, and `old` and `new` records."""

    def nest_as_struct(orders: DataFrame, alias: str) -> DataFrame:
        return orders.select(*ORDER_KEY, F.struct(*ORDERS_CLEAN.names).alias(alias))

    def build_comparison_struct(side: str) -> Column:
        compare_cols = [*ORDER_ATTRIBUTES, "gross_revenue", "items_sold"]
        return F.struct(*[f"{side}.{name}" for name in compare_cols])

    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(
            build_comparison_struct("old") != build_comparison_struct("new"), "update"
        )
    )
    joined = nest_as_struct(old, "old").join(
        nest_as_struct(new, "new"), list(ORDER_KEY), "full"
    )
    return joined.withColumn("action", action).filter(F.col("action").isNotNull())


def merge_resent_orders(
    outputs: Outputs,
    resent: Inputs,
    duplicates: DuplicatePolicy = DuplicatePolicy.ACCUMULATE,
) -> DataFrame:
    """Merge corrected daily files into the history tables and return the order change log.

    The change log is also written to `order_changes`, partitioned by update number.
    """
    update_number = outputs.order_updates.recover().number + 1
    existing = outputs.orders_clean.read(resent.days)
    changes = materialize(order_changes(existing, clean_orders(resent, duplicates)))
    change_log = changes.select(
        *ORDER_KEY,
        "action",
        F.col("old.net_revenue").alias("old_net"),
        F.col("new.net_revenue").alias("new_net"),
    )
    days = collect_distinct_days(changes)
    if not days:
        return change_log
    log_path = f"{outputs.folder}/order_changes/update={update_number}"
    change_log.write.parquet(log_path, "overwrite")
    unchanged = outputs.orders_clean.read(days).join(
        changes, list(ORDER_KEY), "left_anti"
    )
    # A day appended twice has duplicate orders. Deduplicate so that one new row replaces both.
    upserts = changes.filter(F.col("new").isNotNull()).select("new.*").distinct()
    _rewrite_history(outputs, unchanged.unionByName(upserts), days)
    return outputs.spark.read.schema(change_log.schema).parquet(log_path)


def late_refund_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write history as of each scheduled run, merge late refunds, and return affected orders."""
    inputs = read_inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    orders = _write_initial_history(inputs, outputs)
    restate_refunds(outputs, inputs.refunds)

    before = orders.filter(F.col("late_refunds") > 0).select(
        *ORDER_KEY,
        "gross_revenue",
        "late_refunds",
        "late_amount",
        (F.col("gross_revenue") + F.col("known_amount")).alias("net_before"),
    )
    after = outputs.orders_clean.read().select(
        *ORDER_KEY, F.col("net_revenue").alias("net_after")
    )
    return cast_decimals_to_double(before.join(after, list(ORDER_KEY)))


def late_refund_summary_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late refunds into the stored summaries and return rows whose net revenue changed."""
    inputs = read_inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    key_cols = ["batch_date", *SUMMARY_KEY]

    def read_summary(*extra_cols: str, net_alias: str) -> DataFrame:
        net_revenue = F.col("net_revenue_eur").alias(net_alias)
        return outputs.daily_city_sales.read().select(
            *key_cols, *extra_cols, net_revenue
        )

    late_refund_totals = (
        _write_initial_history(inputs, outputs)
        .filter(F.col("late_refunds") > 0)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("restated_orders"),
            *[total(name).alias(name) for name in _LATE_REFUND_COLUMNS],
        )
    )
    before = materialize(read_summary(net_alias="net_before"))
    restate_refunds(outputs, inputs.refunds)
    joined = read_summary("gross_revenue_eur", net_alias="net_after").join(
        before, key_cols
    )
    return cast_decimals_to_double(
        joined.filter(F.col("net_before") != F.col("net_after"))
        .join(late_refund_totals, key_cols)
        .select(
            *key_cols,
            "gross_revenue_eur",
            "restated_orders",
            *_LATE_REFUND_COLUMNS,
            "net_before",
            "net_after",
        )
    )


def resent_order_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order feed, merge resent days at row level, and return the change log."""
    feed = read_inputs(spark, data_dir)
    resent = read_inputs(spark, data_dir, orders_table="order_resends")
    outputs = Outputs(spark, output_dir)
    outputs.order_updates.recover()
    outputs.orders_clean.replace(clean_orders(feed), feed.days)
    return cast_decimals_to_double(merge_resent_orders(outputs, resent))


def _write_initial_history(inputs: Inputs, outputs: Outputs) -> DataFrame:
    """Write both history tables without late refunds and return the `with_late_refunds` result."""
    totals = compute_order_totals(inputs.orders, inputs.customers)
    orders = materialize(with_late_refunds(totals, inputs.refunds))
    initial_orders = with_net_revenue(orders, F.col("known_amount"))
    days = inputs.days
    outputs.order_updates.recover()
    run_concurrently(
        outputs.spark,
        lambda: outputs.orders_clean.replace(initial_orders, days),
        lambda: outputs.daily_city_sales.replace(daily_summary(initial_orders), days),
    )
    return orders


def _rewrite_history(outputs: Outputs, orders: DataFrame, days: list[date]) -> None:
    """Overwrite the order partitions for `days`, and their summaries if that table exists.

    Summaries are written first, so after an interruption the stale orders still identify the days
    to reprocess. A day that was appended twice keeps its totals, but in one summary row per group
    instead of two.
    """

    def restate_summaries(staged_orders: DataFrame) -> None:
        if outputs.daily_city_sales.exists():
            outputs.daily_city_sales.replace(daily_summary(staged_orders), days)

    outputs.order_updates.rewrite(orders, days, once_staged=restate_summaries)

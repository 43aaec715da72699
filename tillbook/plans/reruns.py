"""Reprocess daily batches after corrected files arrive or a run is interrupted."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import create_days_df
from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.operators.revenue import SUMMARY_KEY, daily_summary
from tillbook.plans.consolidation import (
    DuplicatePolicy,
    WriteMode,
    clean_orders,
    publish,
)
from tillbook.plans.outputs import Outputs
from tillbook.schemas import DAILY_CITY_SALES
from tillbook.sources.inputs import Inputs, read_inputs
from tillbook.storage.tables import DatePartitionedDataset
from tillbook.storage.workspace import run_concurrently


def resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    duplicates: DuplicatePolicy | str = DuplicatePolicy.ACCUMULATE,
) -> list[date]:
    """Publish the input days not marked complete in the run log and return them.

    Partitions are overwritten rather than appended to, which also repairs partial writes.
    """
    outputs = Outputs(spark, output_dir)
    pending = read_inputs(spark, input_dir, except_days=outputs.complete_days())
    publish(pending, outputs, DuplicatePolicy(duplicates), WriteMode.REPLACE)
    return pending.days


def summarize_outputs(outputs: Outputs) -> DataFrame:
    """Return each output's row count and the net order revenue for every completed day."""
    one = F.lit(1)
    table_metrics = [
        (
            outputs.orders_clean,
            {"history_orders": one, "history_net": F.col("net_revenue")},
        ),
        (outputs.daily_city_sales, {"history_summary_rows": one}),
        (outputs.daily_summary, {"csv_summary_rows": one}),
        (outputs.rejected_items, {"csv_rejected_rows": one}),
    ]

    def make_read_task(
        table: DatePartitionedDataset, metrics: dict[str, Column]
    ) -> Callable[[], DataFrame]:
        return lambda: table.read().withColumns(metrics).select("batch_date", *metrics)

    metric_dfs = run_concurrently(
        outputs.spark,
        *[make_read_task(table, metrics) for table, metrics in table_metrics],
    )
    days_df = create_days_df(outputs.spark, outputs.complete_days())
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        metric_dfs,
        days_df,
    )
    agg_exprs = [
        total(name).alias(name) for _, metrics in table_metrics for name in metrics
    ]
    return combined_df.groupBy("batch_date").agg(*agg_exprs)


def resent_day_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which summary rows would change, and by how much, if the resent days were replaced.

    A row is returned if any of its six published metrics differs, with `old_` and `new_` columns
    for each. Metrics default to 0 on the side where the row is missing. Nothing is published.
    """
    resent_inputs = read_inputs(spark, data_dir, orders_table="order_resends")
    original_inputs = read_inputs(
        spark, data_dir, resent_inputs.days, skip_missing_days=True
    )
    join_keys = ["batch_date", *SUMMARY_KEY]
    metric_cols = [name for name in DAILY_CITY_SALES.names if name not in join_keys]

    def build_summary(inputs: Inputs, prefix: str) -> DataFrame:
        rename_map = {name: f"{prefix}_{name}" for name in metric_cols}
        return daily_summary(clean_orders(inputs)).withColumnsRenamed(rename_map)

    old_summary, new_summary = run_concurrently(
        spark,
        lambda: build_summary(original_inputs, "old"),
        lambda: build_summary(resent_inputs, "new"),
    )
    change_flags = F.array(
        *[F.col(f"old_{name}") != F.col(f"new_{name}") for name in metric_cols]
    )
    return cast_decimals_to_double(
        old_summary.join(new_summary, join_keys, "full")
        .fillna(0)
        .filter(F.array_contains(change_flags, True))
        .withColumn(
            "net_change", F.col("new_net_revenue_eur") - F.col("old_net_revenue_eur")
        )
    )


def daily_sales_rerun_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed, append the resent days, and return daily totals for each output."""
    outputs = _publish_feed_then_resends(spark, data_dir, output_dir, WriteMode.APPEND)
    return cast_decimals_to_double(summarize_outputs(outputs))


def daily_sales_replace_resent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feed, overwrite resent days in all outputs, and return the summary history."""
    outputs = _publish_feed_then_resends(spark, data_dir, output_dir, WriteMode.REPLACE)
    return cast_decimals_to_double(outputs.daily_city_sales.read())


def daily_sales_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a partial write on the middle day, resume, and return daily totals per output."""
    inputs = read_inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    middle_index = len(inputs.days) // 2
    publish(inputs.only(inputs.days[:middle_index]), outputs, mode=WriteMode.REPLACE)

    # Simulate a run that fails after writing only the middle day's orders.
    interrupted_inputs = inputs.only(inputs.days[middle_index : middle_index + 1])
    outputs.runs.begin(interrupted_inputs.days)
    outputs.orders_clean.append(clean_orders(interrupted_inputs))

    resume(spark, data_dir, outputs.folder)
    if republished_days := resume(spark, data_dir, outputs.folder):
        raise RuntimeError(
            f"A further restart should write nothing, but it published {republished_days}"
        )
    return cast_decimals_to_double(summarize_outputs(outputs)).select(
        "batch_date",
        F.col("history_orders").alias("order_rows"),
        F.col("history_net").alias("net_revenue"),
        F.col("history_summary_rows").alias("summary_rows"),
        F.col("csv_rejected_rows").alias("rejected_rows"),
    )


def _publish_feed_then_resends(
    spark: SparkSession, data_dir: str, output_dir: str | None, mode: WriteMode
) -> Outputs:
    feed = read_inputs(spark, data_dir)
    resends = read_inputs(spark, data_dir, orders_table="order_resends")
    outputs = Outputs(spark, output_dir)
    publish(feed, outputs, mode=mode)
    publish(resends, outputs, mode=mode)
    return outputs

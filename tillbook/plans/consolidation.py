"""Daily consolidation of order files into net revenue by date, city and channel.

Multiple days run as a single Spark plan, with the same result as running each day separately.
"""

import logging
from datetime import date, datetime, timedelta
from enum import StrEnum
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import day_range, parse_day
from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.cleaning import rejected_lines
from tillbook.operators.revenue import (
    daily_summary,
    apply_refunds,
    compute_order_totals,
    filter_refunds_by_orders,
)
from tillbook.plans.outputs import Outputs
from tillbook.sources.inputs import Inputs, read_inputs
from tillbook.storage.tables import DatePartitionedTable
from tillbook.storage.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)

SHOP_TIME_ZONE = "Europe/Paris"


class DuplicatePolicy(StrEnum):
    """How to handle duplicate paid orders within a daily file."""

    ACCUMULATE = "accumulate"
    KEEP_FIRST = "keep_first"


class WriteMode(StrEnum):
    """How to write a day that has already been published.

    `APPEND` appends to both history tables, overwrites the day's summary file, and overwrites its
    rejects only if there are new ones. `REPLACE` replaces all previous output for the day.
    """

    APPEND = "append"
    REPLACE = "replace"


def consolidate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
    *,
    duplicates: DuplicatePolicy | str = DuplicatePolicy.ACCUMULATE,
    mode: WriteMode | str = WriteMode.APPEND,
    skip_missing_days: bool = False,
) -> Outputs:
    """Consolidate and publish one day, a date range, or all available days (the default).

    Nothing is written if the customers, the refunds or the orders of a requested day are missing.
    """
    if first_day is None and last_day is not None:
        raise ValueError("A range of days needs a first day")
    days = None if first_day is None else day_range(first_day, last_day)
    inputs = read_inputs(spark, input_dir, days, skip_missing_days=skip_missing_days)
    outputs = Outputs(spark, output_dir)
    publish(inputs, outputs, DuplicatePolicy(duplicates), WriteMode(mode))
    return outputs


def run_daily_consolidation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_date: date | str | None = None,
    *,
    duplicates: DuplicatePolicy | str = DuplicatePolicy.ACCUMULATE,
    mode: WriteMode | str = WriteMode.APPEND,
) -> Outputs:
    """Run the scheduled consolidation for the day before `run_date`."""
    batch_date = get_batch_date(run_date)
    return consolidate(
        spark, input_dir, output_dir, batch_date, duplicates=duplicates, mode=mode
    )


def get_batch_date(run_date: date | str | None = None) -> date:
    """Return the day before `run_date`. The run date defaults to today in the shop's time zone."""
    if run_date is None:
        run_date = datetime.now(ZoneInfo(SHOP_TIME_ZONE)).date()
    return parse_day(run_date) - timedelta(days=1)


def clean_orders(
    inputs: Inputs, duplicates: DuplicatePolicy = DuplicatePolicy.ACCUMULATE
) -> DataFrame:
    """Build the rows that a run writes to `orders_clean`.

    When specific days are requested, refunds are filtered to those days' orders before aggregation.
    """
    keep_first = duplicates == DuplicatePolicy.KEEP_FIRST
    totals = compute_order_totals(
        inputs.orders, inputs.customers, keep_first=keep_first
    )
    if not inputs.chosen:
        return apply_refunds(totals, inputs.refunds)
    totals = materialize(totals)
    return apply_refunds(totals, filter_refunds_by_orders(inputs.refunds, totals))


def publish(
    inputs: Inputs,
    outputs: Outputs,
    duplicates: DuplicatePolicy = DuplicatePolicy.ACCUMULATE,
    mode: WriteMode = WriteMode.APPEND,
) -> None:
    """Write all four outputs for `inputs.days`, then mark those days as complete."""
    if not inputs.days:
        return
    outputs.order_updates.recover()
    run = outputs.runs.begin(inputs.days)
    run_concurrently(
        outputs.spark,
        lambda: _publish_rejects(inputs, outputs, duplicates, mode),
        lambda: _publish_revenue(inputs, outputs, duplicates, mode),
    )
    outputs.runs.finish(run)
    logger.info(
        "Published %s through %s in %s", run.days[0], run.days[-1], outputs.folder
    )


def daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate every daily file, publish all outputs, and return the stored summary history."""
    outputs = consolidate(spark, data_dir, output_dir)
    return cast_decimals_to_double(outputs.daily_city_sales.read())


def daily_sales_keep_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like `daily_sales`, but keep only the first paid record per order in each file."""
    outputs = consolidate(
        spark, data_dir, output_dir, duplicates=DuplicatePolicy.KEEP_FIRST
    )
    return cast_decimals_to_double(outputs.daily_city_sales.read())


def daily_sales_previous_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | str | None = None,
) -> DataFrame:
    """Consolidate the day before `run_date` (by default the latest file) and return its summary."""
    inputs = read_inputs(
        spark, data_dir, None if run_date is None else [get_batch_date(run_date)]
    )
    inputs = inputs.only(inputs.days[-1:])
    outputs = Outputs(spark, output_dir)
    publish(inputs, outputs)
    return cast_decimals_to_double(outputs.daily_city_sales.read(inputs.days))


def _publish_rejects(
    inputs: Inputs, outputs: Outputs, duplicates: DuplicatePolicy, mode: WriteMode
) -> None:
    rejects = rejected_lines(
        inputs.orders, keep_first=duplicates == DuplicatePolicy.KEEP_FIRST
    )
    if mode == WriteMode.REPLACE:
        outputs.rejected_items.replace(rejects, inputs.days)
    else:
        outputs.rejected_items.overwrite(rejects)


def _publish_revenue(
    inputs: Inputs, outputs: Outputs, duplicates: DuplicatePolicy, mode: WriteMode
) -> None:
    """Write orders and their summary, reusing the persisted orders to avoid recomputing them."""

    def write_history(table: DatePartitionedTable, df: DataFrame) -> None:
        if mode == WriteMode.REPLACE:
            table.replace(df, inputs.days)
        else:
            table.append(df)

    orders = clean_orders(inputs, duplicates)
    if mode == WriteMode.APPEND and set(inputs.days) & set(outputs.orders_clean.days()):
        # Materialize this run's orders, since reading them back would include an earlier run's rows.
        orders = materialize(orders)
        write_history(outputs.orders_clean, orders)
    else:
        write_history(outputs.orders_clean, orders)
        orders = outputs.orders_clean.read(inputs.days)
    summary = materialize(daily_summary(orders))
    run_concurrently(
        outputs.spark,
        lambda: outputs.daily_summary.replace(summary, inputs.days),
        lambda: write_history(outputs.daily_city_sales, summary),
    )

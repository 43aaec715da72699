"""Jobs that use past customer snapshots to derive the history missing from the current export."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import collect_distinct_days, filter_by_days
from tillbook.errors import MissingInputError
from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.revenue import daily_summary, compute_order_revenue
from tillbook.operators.snapshots import (
    build_change_feed,
    extended_versions,
    snapshot_date_as_of,
    deduplicate_snapshots,
    upserted_master,
)
from tillbook.schemas import (
    LONG,
    CUSTOMERS,
    DATE,
    BOOLEAN,
    STRING,
    columns,
    extend_schema,
)
from tillbook.sources.tables import TableReader
from tillbook.storage.tables import DatePartitionedTable
from tillbook.storage.updates import TableUpdater
from tillbook.storage.workspace import resolve_output_dir

MASTER_SCHEMA = extend_schema(
    CUSTOMERS, first_seen=DATE, last_seen=DATE, revisions=LONG, is_deleted=BOOLEAN
)
VERSIONS_SCHEMA = columns(
    customer_id=STRING,
    version_no=LONG,
    city=STRING,
    is_active=BOOLEAN,
    valid_from=DATE,
    valid_to=DATE,
)

# Takes the existing rows, the newer snapshot records and their dates; returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame, Sequence[date]], DataFrame]


def apply_snapshots(
    table: DatePartitionedTable,
    merge_fn: MergeFunction,
    snapshots: DataFrame,
    row_counts: Mapping[date, int],
) -> None:
    """Merge snapshots into a table, given the row count for each snapshot date.

    The counts are recorded in the table's update log. Snapshots newer than all those applied are
    merged incrementally. If an earlier snapshot arrives late or its row count changes, the table
    is fully rebuilt, which requires every snapshot.
    """
    updater = TableUpdater(table)
    logged_counts = json.loads(updater.recover().notes.get("exports", "{}"))
    applied_counts = {
        date.fromisoformat(day): count for day, count in logged_counts.items()
    }
    if not (
        pending_days := sorted(
            day for day in row_counts if row_counts[day] != applied_counts.get(day)
        )
    ):
        return
    counts_json = json.dumps(
        {
            day.isoformat(): count
            for day, count in {**applied_counts, **row_counts}.items()
        }
    )
    is_incremental = bool(applied_counts) and pending_days[0] > max(applied_counts)
    if not is_incremental and (
        missing_days := applied_counts.keys() - row_counts.keys()
    ):
        raise MissingInputError(
            f"The export of {pending_days[0]} needs a rebuild, but {min(missing_days)} is gone"
        )
    days = pending_days if is_incremental else sorted(row_counts)
    records = deduplicate_snapshots(filter_by_days(snapshots, days, "snapshot_date"))
    merged = merge_fn(table.read(None if is_incremental else []), records, days)
    if applied_counts:
        updater.rewrite(merged, table.days(), exports=counts_json)
    else:
        updater.create(merged, exports=counts_json)


def build_point_in_time_orders(
    feed: DataFrame, snapshots: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Build the order history, joining each order to the customer snapshot as of its batch date."""
    snapshot_date = snapshot_date_as_of(
        "batch_date", collect_distinct_days(snapshots, "snapshot_date")
    )
    feed = feed.withColumn("snapshot_date", snapshot_date)
    return compute_order_revenue(
        feed, snapshots, refunds, ("customer_id", "snapshot_date")
    )


def customer_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest record into the master table, soft-deleting removed ones."""
    path = f"{resolve_output_dir(spark, output_dir)}/customer_master"
    return _backfill_snapshots(
        DatePartitionedTable(spark, path, MASTER_SCHEMA, "first_seen"),
        upserted_master,
        data_dir,
    )


def customer_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each customer's city and active flag."""
    path = f"{resolve_output_dir(spark, output_dir)}/customer_versions"
    return _backfill_snapshots(
        DatePartitionedTable(spark, path, VERSIONS_SCHEMA, "valid_from"),
        extended_versions,
        data_dir,
    )


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, removed and changed customers from the full snapshots."""
    snapshots = TableReader(spark, data_dir)["customer_snapshots"]
    return build_change_feed(
        deduplicate_snapshots(snapshots),
        collect_distinct_days(snapshots, "snapshot_date"),
    )


def daily_sales_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary using each customer's city and active flag as of the batch date."""
    tables = TableReader(spark, data_dir)
    orders = build_point_in_time_orders(
        tables["order_feed"], tables["customer_snapshots"], tables["refunds"]
    )
    return cast_decimals_to_double(daily_summary(orders))


def _backfill_snapshots(
    table: DatePartitionedTable, merge_fn: MergeFunction, data_dir: str
) -> DataFrame:
    """Apply all snapshots. A new table is first backfilled in one pass with all but the latest."""
    snapshots = TableReader(table.spark, data_dir)["customer_snapshots"]
    row_counts = sorted(snapshots.groupBy("snapshot_date").count().collect())
    if not table.exists():
        apply_snapshots(table, merge_fn, snapshots, dict(row_counts[:-1]))
    apply_snapshots(table, merge_fn, snapshots, dict(row_counts))
    return table.read()

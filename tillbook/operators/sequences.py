"""Running totals and lagged values over window partitions that may be too large for one task.

A standard window sends all rows for a key to the same task. This module instead range-partitions
rows by key and sort order, which splits a long sequence into chunks. The window runs within each
chunk, and the carry-over from earlier chunks is computed from only the last row of each.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName
from tillbook.functions.money import zero_if_null
from tillbook.storage.workspace import materialize


def with_running_totals_and_lags(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    running: Mapping[str, ColumnOrName] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lagged values, with the same results as a standard window.

    `order_by` must be unique within a partition, and an empty `partition_by` treats all rows as one
    partition. Each entry in `running` adds a column of that name with the cumulative sum up to and
    including the current row. Each name in `previous` adds `previous_<name>`, the column's last
    non-null value before the current row.
    """
    running = running or {}
    partition_key = F.struct(*partition_by or [F.lit(0)])
    # Sorting by the hash first avoids comparing long keys that share a prefix.
    chunked = (
        df.withColumn("_hash", F.hash(partition_key))
        .repartitionByRange("_hash", *partition_by, *order_by)
        .withColumn("_chunk", F.spark_partition_id())
    )
    chunk_window = Window.partitionBy("_hash", *partition_by, "_chunk").orderBy(
        *order_by
    )
    running_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lag_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    # Materialize so that both consumers below see the same chunk boundaries.
    chunk_results = materialize(
        chunked.withColumns(
            {
                "_last": F.lead("_hash").over(chunk_window).isNull(),
                **{
                    name: zero_if_null(F.sum(value).over(running_window))
                    for name, value in running.items()
                },
                **{
                    f"previous_{name}": F.last(name, True).over(lag_window)
                    for name in previous
                },
            }
        )
    ).withColumn("_key", partition_key)
    # Safe to broadcast: at most one row per shuffle partition, regardless of data size.
    carry_over = F.broadcast(_inherited(chunk_results, list(running), previous))
    totals = {
        name: F.col(name) + zero_if_null(f"_inherited.{name}") for name in running
    }
    lags = {
        f"previous_{n}": F.coalesce(f"previous_{n}", f"_inherited.{n}")
        for n in previous
    }
    return (
        chunk_results.join(carry_over, ["_chunk", "_key"], "left")
        .withColumns(totals | lags)
        .drop("_hash", "_key", "_chunk", "_last", "_inherited")
    )


def _inherited(
    chunk_results: DataFrame, total_cols: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Return each chunk's carry-over: the accumulated state of the previous chunk's last key."""
    latest_values = [
        F.coalesce(name, f"previous_{name}").alias(name) for name in lag_cols
    ]
    # Selecting a whole row sorts all candidates, so pre-filter by hash to about one per chunk.
    last_hashes = chunk_results.groupBy("_chunk").agg(F.max("_hash").alias("_hash"))
    candidates = chunk_results.filter("_last").join(
        F.broadcast(last_hashes), ["_chunk", "_hash"], "left_semi"
    )
    last_row = F.max_by(F.struct("_key", *total_cols, *latest_values), "_key")
    chunk_ends = (
        candidates.groupBy("_chunk")
        .agg(last_row.alias("end"))
        .select("_chunk", "end.*")
    )
    key_window = Window.partitionBy("_key").orderBy("_chunk")
    state = F.struct(
        *[F.sum(name).over(key_window).alias(name) for name in total_cols],
        *[F.last(name, True).over(key_window).alias(name) for name in lag_cols],
    )
    # Range boundaries come from actual row values, so no intermediate chunk is empty.
    return chunk_ends.select(
        "_key", (F.col("_chunk") + 1).alias("_chunk"), state.alias("_inherited")
    )

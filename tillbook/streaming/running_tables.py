"""Aggregate tables and materialized views updated incrementally from a stream."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.days import collect_distinct_days
from tillbook.functions.times import truncate_to_week
from tillbook.operators.joins import semi_join, get_column_bounds
from tillbook.storage.tables import DatePartitionedTable
from tillbook.storage.updates import TableUpdater, get_update_log
from tillbook.storage.workspace import materialize
from tillbook.streaming.journal import JournalRows, ingest_stream

# Null timestamps and placeholders such as year 1 are clamped to the first or last partition.
_FIRST_WEEK = date(1970, 1, 5)
_LAST_WEEK = date(2100, 1, 4)


@dataclass(frozen=True)
class IncrementalTable:
    """A table with one row per `key`, partitioned by week.

    `combine` aggregates to one row per key and must accept its own output, so that existing and
    new rows can be merged in any order. `day` determines a row's week partition. An aggregated
    row's `day` must equal that of one of its input rows, which holds if `day` is part of the key
    or a minimum date.
    """

    path: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    day: Column

    def absorb(
        self,
        stream: DataFrame,
        transform: Callable[[JournalRows], DataFrame] = lambda rows: rows.new,
    ) -> DatePartitionedTable:
        """Upsert new rows from `stream` and return the stored table, including its `week` column.

        `transform` maps journal rows to the table's schema when this cannot be done on the stream.
        """
        spark = stream.sparkSession
        last_merge_number = get_update_log(spark, self.path).last().number
        journal_rows = ingest_stream(
            stream, f"{self.path}.stream", last_merge_number + 1
        )
        new_df = self._combined(transform(journal_rows))
        table = DatePartitionedTable(spark, self.path, new_df.schema, "week")
        updater = TableUpdater(table)
        updater.recover()
        if not journal_rows.new.isEmpty():
            if last_merge_number:
                self._merge(materialize(new_df), updater)
            else:
                updater.create(new_df)
        return table

    def _merge(self, new_df: DataFrame, updater: TableUpdater) -> None:
        """Merge `new_df` into the table, rewriting only the affected partitions.

        To find them, existing keys are read only within the range of the new keys and are not
        shuffled.
        """
        leading_key = F.col(self.key[0])
        min_key, max_key = get_column_bounds(new_df, self.key[0])
        existing_df = updater.table.read().filter(
            leading_key.between(min_key, max_key) | leading_key.isNull()
        )
        # Wrap the join key in a struct to make the comparison null-safe.
        key_and_week = [F.struct(*self.key).alias("key"), "week"]
        matched_df = semi_join(
            existing_df.select(key_and_week), new_df.select(key_and_week), ["key"]
        )
        weeks = collect_distinct_days(
            matched_df.union(new_df.select(key_and_week)), "week"
        )
        updater.rewrite(
            self._combined(updater.table.read(weeks).unionByName(new_df)), weeks
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        week = F.least(
            F.greatest(truncate_to_week(self.day), F.lit(_FIRST_WEEK)),
            F.lit(_LAST_WEEK),
        )
        return self.combine(df).withColumn("week", week)


class MaterializedView:
    """A materialized view of an incremental table that refreshes only changed week partitions.

    The view's own log records the last source merge it processed, so an interrupted refresh is
    retried on the same weeks. `notes` holds the metadata from the last successful refresh.
    """

    def __init__(self, source: DatePartitionedTable, path: str):
        self._source, self._path = source, path
        self._log = get_update_log(source.spark, path)
        self.notes = self._log.last().notes
        last_processed_merge = int(self.notes.get("merge", 0))
        new_merges = get_update_log(source.spark, source.path).runs(
            after=last_processed_merge
        )
        self.changed_weeks = {week for merge in new_merges for week in merge.days}
        self._merge = str(last_processed_merge + len(new_merges))

    def renew(
        self,
        transform: Callable[[DataFrame], DataFrame],
        rule: str,
        extra_weeks: Collection[date] = (),
        **metadata: str,
    ) -> DataFrame:
        """Refresh the view by applying `transform` to the changed weeks and `extra_weeks`.

        All weeks are recomputed if `rule` has changed since the last refresh.
        """
        weeks = self.changed_weeks | set(extra_weeks)
        if rule != self.notes.get("rule"):
            weeks = set(self._source.days())
        refreshed_df = transform(self._source.read(weeks))
        table = DatePartitionedTable(
            self._source.spark, self._path, refreshed_df.schema, "week"
        )
        if weeks:
            table.replace(refreshed_df, weeks)
            self._log.finish(
                self._log.begin(weeks, merge=self._merge, rule=rule, **metadata)
            )
        return table.read().drop("week")

"""Read-modify-write updates of a Parquet table that can recover from a failure at any point."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import files
from tillbook.storage.run_log import Run, RunLog
from tillbook.storage.tables import DatePartitionedTable, conform_to_schema


def get_update_log(spark: SparkSession, table_path: str) -> RunLog:
    """Return the update log stored alongside the table."""
    return RunLog(spark, f"{table_path}.updates/log")


@dataclass(frozen=True)
class TableUpdater:
    """Applies sequentially numbered updates to a table.

    Plain Parquet cannot replace multiple partitions atomically. New data for the affected dates
    is therefore staged alongside the table and logged before it is copied in, so a logged update
    can always be replayed from staging. Call `recover` before any other use of the table.
    """

    table: DatePartitionedTable

    @property
    def _log(self) -> RunLog:
        return get_update_log(self.table.spark, self.table.path)

    def recover(self) -> Run:
        """Complete any interrupted update and return the latest one, numbered 0 if none exists."""
        last_run = self._log.last()
        if not last_run.finished:
            self._complete(last_run)
        return last_run

    def create(self, df: DataFrame, **notes: str) -> None:
        """Write the initial load, which needs no staging as it does not depend on existing rows."""
        self.table.replace(df, self.table.days())
        self._complete(self._log.begin(self.table.days(), **notes))

    def rewrite(
        self,
        df: DataFrame,
        days: Collection[date],
        once_staged: Callable[[DataFrame], None] | None = None,
        **notes: str,
    ) -> None:
        """Replace the partitions for `days` with `df`, which may be derived from them.

        The `once_staged` callback receives the staged rows before the table is modified.
        """
        staging_id = uuid.uuid4().hex
        conform_to_schema(df, self.table.schema).write.parquet(
            self._stage_folder(staging_id)
        )
        if once_staged:
            once_staged(self._staged_rows(staging_id))
        self._complete(self._log.begin(days, stage=staging_id, **notes))
        file_system, hadoop_path = files.resolve_hadoop_path(
            self.table.spark, self._stage_folder(staging_id)
        )
        file_system.delete(hadoop_path, True)

    def _stage_folder(self, staging_id: str) -> str:
        return f"{self.table.path}.updates/stage-{staging_id}"

    def _staged_rows(self, staging_id: str) -> DataFrame:
        return self.table.spark.read.schema(self.table.schema).parquet(
            self._stage_folder(staging_id)
        )

    def _complete(self, run: Run) -> None:
        if "stage" in run.notes:
            self.table.replace(self._staged_rows(run.notes["stage"]), run.days)
        self._log.finish(run)

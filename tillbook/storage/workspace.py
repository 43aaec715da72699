"""Store intermediate results under `spark.checkpoint.dir`, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    if (
        shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
    ):
        return shared_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tillbook/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path for a trial run."""
    return output_dir.rstrip("/") if output_dir else make_unique_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read them back.

    This truncates the lineage, gives downstream readers a stable snapshot and gives the planner
    accurate size statistics. The scratch table is deleted when the application exits.
    """
    return _stored_in(make_unique_path(rows.sparkSession, "scratch"), rows)


class IterationCheckpointer:
    """Checkpoints the state of a loop, retaining only the latest iteration."""

    def __init__(self):
        self._scratch: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` as `materialize` does, then delete the previous checkpoint."""
        previous_path, self._scratch = self._scratch, make_unique_path(
            rows.sparkSession, "scratch"
        )
        checkpointed_df = _stored_in(self._scratch, rows)
        if previous_path:
            file_system, hadoop_path = files.resolve_hadoop_path(
                rows.sparkSession, previous_path
            )
            file_system.delete(hadoop_path, True)
        return checkpointed_df


def _stored_in(scratch: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(scratch)
    file_system, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, scratch)
    file_system.deleteOnExit(hadoop_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist them on exit. Lost cache blocks are recomputed."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

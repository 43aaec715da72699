"""Read input tables from a data directory, each stored as a `<name>.parquet` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.errors import MissingInputError
from tillbook.storage import files

SCHEMAS = {
    "order_feed": schemas.ORDER_FEED,
    "order_resends": schemas.ORDER_FEED,
    "customers": schemas.CUSTOMERS,
    "customer_snapshots": schemas.CUSTOMER_SNAPSHOTS,
    "refunds": schemas.REFUNDS,
    "refund_reviews": schemas.REFUND_REVIEWS,
    "order_files": schemas.TEXT_FILES,
    "customer_files": schemas.TEXT_FILES,
    "refund_files": schemas.TEXT_FILES,
    "dump_lines": schemas.DUMP_LINES,
}
STREAM_OPTIONS = {
    # Split a backlog into micro-batches so that an interruption loses only the current batch.
    "maxBytesPerTrigger": str(256 * 1024**3),
    # By default, Spark silently skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class TableReader:
    """Reads tables by name with their declared schemas: `TableReader(spark, folder)["refunds"]`."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        self._require(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of its existing files and any added later."""
        self._require(name)
        path = f"{self.folder}/{name}.parquet"
        if not files.is_directory(self.spark, path):
            # The file stream source rejects a single-file path but accepts a glob that matches it.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**STREAM_OPTIONS)
            .parquet(path)
        )

    def _require(self, name: str) -> None:
        if name not in self:
            raise MissingInputError(
                f"There is no table {name}.parquet in {self.folder}"
            )

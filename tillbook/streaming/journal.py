"""An append-only journal for exactly-once delivery from a stream to the downstream merge."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.storage import files
from tillbook.storage.tables import create_empty_df


@dataclass(frozen=True)
class JournalRows:
    """Journal rows, split into `new` (not yet merged) and `earlier` (already merged)."""

    new: DataFrame
    earlier: DataFrame

    @property
    def all(self) -> DataFrame:
        """All rows ingested so far."""
        return self.earlier.unionByName(self.new)


def ingest_stream(
    stream: DataFrame,
    base_dir: str,
    merge_number: int,
    partition_by: Sequence[str] = (),
) -> JournalRows:
    """Append all available data from `stream` to the journal under `base_dir`.

    Rows are partitioned by the number of the merge that will consume them. If a run stops before
    that merge is logged, the next run appends under the same number and merges all of those rows.
    Filters on the `partition_by` columns benefit from partition pruning.
    """
    spark = stream.sparkSession
    journal_path = f"{base_dir}/journal"
    tagged_stream = stream.withColumn("merge_number", F.lit(merge_number))
    query = (
        tagged_stream.writeStream.format("parquet")
        .partitionBy("merge_number", *partition_by)
        .option("checkpointLocation", f"{base_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(journal_path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if files.exists(spark, journal_path):
        journal_df = spark.read.schema(tagged_stream.schema).parquet(journal_path)
    else:
        journal_df = create_empty_df(spark, tagged_stream.schema)
    return JournalRows(
        new=journal_df.filter(F.col("merge_number") == merge_number).drop(
            "merge_number"
        ),
        earlier=journal_df.filter(F.col("merge_number") < merge_number).drop(
            "merge_number"
        ),
    )

"""Pass rows to Python workers in size-limited Arrow batches to leave memory for processing."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit unless already set. Results are unaffected.

    Text batches reach Spark's default limit, and each task holds several copies of one off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call `mapInArrow` after applying `limit_arrow_batch_size`."""
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, schema)

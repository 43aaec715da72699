"""Size estimates from query plan statistics, for decisions such as choosing a join strategy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Assumed maximum ratio of in-memory hash table size to compressed size.
_MEMORY_EXPANSION_FACTOR = 32
# Per-row hash table overhead: a copy of the key, lengths and a slot.
_ENTRY_BYTES = 64
# A broadcast of this size fits in memory on any driver.
_SAFE_BROADCAST_BYTES = 8 << 20
# A join's hash table cannot spill, so cap the size of each build-side partition.
_MAX_PARTITION_BYTES = 256 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's estimate: compressed size for a scan, greatly inflated after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`.

    A few megabytes of Parquet can hold millions of rows, so in case of doubt they are counted.
    """
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    estimated_bytes = estimate_size_bytes(df)
    max_bytes = max(threshold, _SAFE_BROADCAST_BYTES)
    if estimated_bytes > threshold:
        return False
    if estimated_bytes * _MEMORY_EXPANSION_FACTOR <= max_bytes:
        return True
    return df.count() * (df._jdf.schema().defaultSize() + _ENTRY_BYTES) <= max_bytes


def fits_partitions(df: DataFrame) -> bool:
    """Check whether one shuffle partition of `df` fits in task memory, assuming no key skew."""
    max_bytes = get_shuffle_partitions(df.sparkSession) * _MAX_PARTITION_BYTES
    return estimate_size_bytes(df) * _MEMORY_EXPANSION_FACTOR <= max_bytes


def may_auto_broadcast(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether the planner might auto-broadcast `df` after pruning its columns to `keys`."""
    if df.isStreaming:
        return False
    threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    return estimate_size_bytes(df.select(*keys)) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()

"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only. Results do not depend on the session configuration.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # With the Spark UI disabled, nothing reads the retained query execution history.
    "spark.sql.ui.retainedExecutions": "20",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-file overhead dominates when writing a file per day, so even small shuffles use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Above 2,000 partitions a shuffle reports only average block sizes, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

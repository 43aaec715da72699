"""Deterministic stratified sampling of sales, reproducible by an auditor from order ids alone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double, safe_divide
from tillbook.operators.joins import lookup_join
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.sources.sales import read_net_sales
from tillbook.storage.workspace import materialize

# Bucket hashes by their first two hex digits, giving at most 256 buckets per stratum.
_HASH_PREFIX_LENGTH = 2


def stratified_sample(net_sales: DataFrame, rate_denominator: int = 100) -> DataFrame:
    """Sample 1 in `rate_denominator` sales per city and channel, by lowest order id SHA-256.

    A histogram of hash prefixes identifies the bucket where each stratum reaches its quota, so
    only sales up to and including that bucket need to be ranked.
    """
    sales = materialize(net_sales.select("order_id", "city", "channel", "gross", "net"))
    hashed_sales = sales.withColumns(
        {"stratum": F.struct("city", "channel"), "digest": F.sha2("order_id", 256)}
    ).withColumn("range", F.substring("digest", 1, _HASH_PREFIX_LENGTH))
    stratum_window = Window.partitionBy("stratum")
    quotas = (
        hashed_sales.groupBy("stratum", "range")
        .count()
        .withColumn("through", F.sum("count").over(stratum_window.orderBy("range")))
        .withColumn("stratum_orders", F.sum("count").over(stratum_window))
        .withColumn("quota", F.ceil(F.col("stratum_orders") / rate_denominator))
        .filter(F.col("through") >= F.col("quota"))
        .groupBy("stratum", "stratum_orders", "quota")
        .agg(F.min("range").alias("last_range"))
    )
    candidates = lookup_join(hashed_sales, materialize(quotas), ["stratum"]).filter(
        F.col("range") <= F.col("last_range")
    )
    return (
        with_running_totals_and_lags(
            candidates, ["stratum"], ["digest"], running={"place": F.lit(1)}
        )
        .filter(F.col("place") <= F.col("quota"))
        .select(
            *sales.columns,
            "stratum_orders",
            safe_divide("stratum_orders", "quota").alias("weight")
        )
    )


def order_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of sales per city and channel for manual review."""
    return cast_decimals_to_double(stratified_sample(read_net_sales(spark, data_dir)))

"""Frequent itemset mining over baskets. A basket is an `order_id` with sorted, distinct `skus`."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.baskets import accepted_skus
from tillbook.functions.money import total
from tillbook.operators.joins import lookup_join
from tillbook.storage.workspace import IterationCheckpointer, materialize

# Maximum SKUs per side of a tile, bounding how much of one basket a task processes at a time.
TILE_SIDE = 64
# Approximate limit on pairs per task, since a task keeps a counter for each distinct pair.
PAIRS_PER_TASK = 3_000_000


def build_baskets(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return materialized, non-empty baskets, retaining the `keep` columns from `sales`."""
    baskets = materialize(
        sales.select("order_id", *keep, accepted_skus().alias("skus"))
    )
    return baskets.filter(F.array_size("skus") > 0)


def count_frequent_skus(baskets: DataFrame, least_baskets: int = 1) -> DataFrame:
    """Return materialized `baskets` counts for each `sku` in at least `least_baskets` baskets."""
    basket_skus = baskets.select(F.explode("skus").alias("sku"))
    counts = basket_skus.groupBy("sku").agg(F.count("*").alias("baskets"))
    return materialize(counts.filter(F.col("baskets") >= least_baskets))


def count_sku_pairs(baskets: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """Count the baskets containing each pair (`sku_a` < `sku_b`) as `baskets_both`.

    Avoids a self-join: baskets are repartitioned according to the estimated pair count, and each
    task pre-aggregates the pairs it generates, so popular SKUs do not cause skew. Large baskets are
    split into tiles. If `common` is given, large baskets are first pruned to those SKUs, so counts
    are only complete for pairs with both SKUs in `common`.
    """
    pairs = _pairs_in_baskets(baskets, common)
    return pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets_both"))


def find_frequent_pairs(baskets: DataFrame, least_baskets: int) -> DataFrame:
    """Return the SKU pairs that occur in at least `least_baskets` baskets.

    Includes support counts for the pair (`baskets_both`) and each SKU (`baskets_a`, `baskets_b`).
    """
    frequent_skus = count_frequent_skus(baskets, least_baskets)
    pairs = count_sku_pairs(baskets, frequent_skus).filter(
        F.col("baskets_both") >= least_baskets
    )
    for side in ("a", "b"):
        counts = frequent_skus.toDF(f"sku_{side}", f"baskets_{side}")
        pairs = lookup_join(pairs, counts, [f"sku_{side}"])
    return pairs.select("sku_a", "sku_b", "baskets_both", "baskets_a", "baskets_b")


def find_frequent_itemsets(baskets: DataFrame, least_baskets: int) -> DataFrame:
    """Return all itemsets of two or more `skus` with a `baskets` count of at least `least_baskets`.

    Starts from `count_sku_pairs` and extends itemsets by one SKU per iteration. Each intermediate
    row represents a frequent itemset within a basket. Its `rest` column holds candidate extensions:
    the basket's later SKUs that form a frequent pair with the itemset's first SKU.
    """
    frequent_skus = count_frequent_skus(baskets, least_baskets)
    pairs = materialize(
        count_sku_pairs(baskets, frequent_skus).filter(
            F.col("baskets_both") >= least_baskets
        )
    )
    levels = [pairs.select(F.array("sku_a", "sku_b"), "baskets_both")]
    checkpointer = IterationCheckpointer()
    prefixes = _extend_itemsets(
        lookup_join(
            _pairs_in_baskets(baskets, frequent_skus),
            pairs,
            ["sku_a", "sku_b"],
            how="left_semi",
        )
        .groupBy("order_id", "sku_a")
        .agg(F.sort_array(F.collect_list("sku_b")).alias("rest"))
        .filter(F.array_size("rest") > 1)
        .groupBy(F.array("sku_a").alias("skus"), "rest")
        .agg(F.count("*").alias("baskets"))
    )
    while not levels[-1].isEmpty():
        candidates = _extend_itemsets(
            checkpointer.store(prefixes.filter(F.array_size("rest") > 0))
        )
        counts = candidates.groupBy("skus").agg(total("baskets").alias("baskets"))
        levels.append(materialize(counts.filter(F.col("baskets") >= least_baskets)))
        prefixes = lookup_join(candidates, levels[-1], ["skus"], how="left_semi")
    return reduce(DataFrame.union, levels).toDF("skus", "baskets")


def _pairs_in_baskets(baskets: DataFrame, common: DataFrame | None) -> DataFrame:
    basket_size = F.array_size("skus")
    small = baskets.filter(basket_size <= TILE_SIDE)
    large = baskets.filter(basket_size > TILE_SIDE)
    tiles = (
        (large if common is None else _prune_baskets(large, common))
        .withColumn("i", F.explode(F.sequence(F.lit(1), basket_size, F.lit(TILE_SIDE))))
        .withColumn("j", F.explode(F.sequence("i", basket_size, F.lit(TILE_SIDE))))
        .select(
            "order_id", F.slice("skus", "i", TILE_SIDE), F.slice("skus", "j", TILE_SIDE)
        )
    )
    blocks = tiles.union(small.select("order_id", "skus", "skus")).toDF(
        "order_id", "a", "b"
    )
    # Spark sizes partitions by input bytes, which are a poor proxy for the number of pairs.
    max_pairs = blocks.agg(total(F.array_size("a") * F.array_size("b"))).first()[0]
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(
            max(parallelism, math.ceil(max_pairs / PAIRS_PER_TASK)), *blocks.columns
        )
        .select("order_id", F.explode("a").alias("sku_a"), "b")
        .select("order_id", "sku_a", F.explode("b").alias("sku_b"))
        .filter(F.col("sku_a") < F.col("sku_b"))
    )


def _prune_baskets(baskets: DataFrame, frequent_skus: DataFrame) -> DataFrame:
    """Filter each basket to the SKUs in `frequent_skus`, dropping baskets that become empty."""
    basket_skus = baskets.select("order_id", F.explode("skus").alias("sku"))
    return (
        lookup_join(basket_skus, frequent_skus, ["sku"], how="left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("sku")).alias("skus"))
    )


def _extend_itemsets(rows: DataFrame) -> DataFrame:
    """Emit one row per SKU in `rest`, appending it to `skus` and keeping later SKUs as `rest`."""
    return rows.select("*", F.posexplode("rest")).select(
        F.array_append("skus", F.col("col")).alias("skus"),
        F.slice("rest", F.col("pos") + 2, F.array_size("rest")).alias("rest"),
        "baskets",
    )

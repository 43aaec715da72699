"""Market basket analysis of SKUs that are bought together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, safe_divide
from tillbook.operators.graphs import page_rank
from tillbook.operators.itemsets import (
    count_frequent_skus,
    build_baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
    count_sku_pairs,
)
from tillbook.schemas import LONG
from tillbook.sources.sales import read_sales


def compute_pair_affinity(baskets: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute lift and two-way confidence for SKU pairs in at least `min_baskets` baskets."""
    confidence_a_to_b = safe_divide("baskets_both", "baskets_a")
    return find_frequent_pairs(baskets, min_baskets).withColumns(
        {
            "confidence_a_to_b": confidence_a_to_b,
            "confidence_b_to_a": safe_divide("baskets_both", "baskets_b"),
            "lift": safe_divide(confidence_a_to_b * baskets.count(), "baskets_b"),
        }
    )


def find_bundle_candidates(
    baskets: DataFrame, min_baskets: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Return itemsets in at least `min_baskets` baskets with support >= `1 / support_divisor`."""
    basket_count = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(basket_count / support_divisor))
    )
    # A non-maximal itemset always has a frequent superset with exactly one more SKU, so it is
    # enough to check the immediate subsets of each itemset.
    immediate_subsets = F.transform("skus", lambda sku: F.array_remove("skus", sku))
    non_maximal = itemsets.select(
        F.explode(immediate_subsets).alias("skus"), F.lit(True).alias("contained")
    )
    return itemsets.join(non_maximal.distinct(), "skus", "left").select(
        F.array_join("skus", "|").alias("skus"),
        F.array_size("skus").cast(LONG).alias("set_size"),
        "baskets",
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
        F.col("contained").isNull().alias("is_maximal"),
    )


def compute_copurchase_centrality(baskets: DataFrame) -> DataFrame:
    """Compute PageRank on the SKU co-purchase graph, weighting edges by shared basket count."""
    nodes = count_frequent_skus(baskets).select(F.col("sku").alias("node"))
    cliques = baskets.select("order_id", "skus").toDF("clique", "nodes")
    edge_endpoints = count_sku_pairs(baskets).select(
        F.explode(F.array("sku_a", "sku_b")).alias("sku")
    )
    return (
        page_rank(nodes, cliques)
        .withColumnRenamed("node", "sku")
        .join(edge_endpoints.groupBy("sku").count(), "sku", "left")
        .select("sku", zero_if_null("count").alias("neighbours"), "score")
    )


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs that are bought together, with confidence and lift."""
    return compute_pair_affinity(build_baskets(read_sales(spark, data_dir)))


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent SKU itemsets as candidates for bundles."""
    return find_bundle_candidates(build_baskets(read_sales(spark, data_dir)))


def sku_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by centrality in the co-purchase graph to identify anchor products."""
    return compute_copurchase_centrality(build_baskets(read_sales(spark, data_dir)))

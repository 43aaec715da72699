"""Recommend SKUs that a customer has not purchased yet but is likely to.

Customers with the same favorite SKU form a segment (the `taste` column). A SKU's score within a
segment is the number of members who bought it, smoothed with a global popularity prior so that
small segments fall back to the bestsellers. All purchases are used, and no SKU pairs are generated.

Each list is the exact top-k of all SKUs by that score. For a customer who has bought n SKUs, it
lies within the first n + `places` entries of the segment and bestseller rankings, so only those
are considered as candidates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide
from tillbook.models.holdout import log_model_metrics, is_delivered_by
from tillbook.operators.itemsets import build_baskets
from tillbook.operators.joins import lookup_join
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.sources.sales import read_sales, read_date_range
from tillbook.storage.workspace import materialize, run_concurrently

_AVERAGE_CUSTOMERS = 50
# A customer who has bought most SKUs needs many ranks, so they are chunked to avoid skew.
RANKS_PER_CHUNK = 256
# Size tasks by row count: candidates compress too well for shuffle size to be a reliable guide.
_RANKS_PER_TASK = 400_000


@dataclass(frozen=True)
class Recommender:
    """A fitted segment-based recommender.

    `bought` holds the purchased customer-SKU pairs. `customers` holds each customer's segment
    (`taste`) and distinct SKU count (`purchases`). `bestsellers` (global) and `rankings`
    (per segment) hold the `score` and 1-based `rank` of each `sku`.
    """

    bought: DataFrame
    customers: DataFrame
    bestsellers: DataFrame
    rankings: DataFrame

    @classmethod
    def fit(cls, baskets: DataFrame) -> "Recommender":
        """Fit on baskets with a `customer_id`. Ties for favorite SKU are broken by popularity."""
        purchases = materialize(_count_purchases(baskets))
        customer_count = purchases.select("customer_id").distinct().count()
        prior_score = _AVERAGE_CUSTOMERS * safe_divide(
            F.count("*"), F.lit(customer_count)
        )
        bestsellers = _ranked(
            purchases.groupBy("sku").agg(prior_score.alias("score")), []
        )
        scored_purchases = lookup_join(purchases, bestsellers, ["sku"])
        favorite_sku = F.min_by("sku", F.struct(-F.col("baskets"), "rank"))
        customers = materialize(
            scored_purchases.groupBy("customer_id").agg(
                favorite_sku.alias("taste"), F.count("*").alias("purchases")
            )
        )
        segment_scores = (
            lookup_join(scored_purchases, customers, ["customer_id"])
            .groupBy("taste", "sku")
            .agg((F.count("*") + F.max("score")).alias("score"))
        )
        return cls(
            purchases.drop("baskets"),
            customers,
            bestsellers,
            _ranked(segment_scores, ["taste"]),
        )

    def recommend(self, places: int, personalized: bool = True) -> DataFrame:
        """Return each customer's top unpurchased SKUs, by popularity only if not `personalized`."""
        candidate_ranks = self.wanted_ranks(places)
        columns = ["customer_id", "sku", "score"]
        candidates = lookup_join(candidate_ranks, self.bestsellers, ["rank"]).select(
            columns
        )
        if personalized:
            candidates = candidates.union(
                lookup_join(candidate_ranks, self.rankings, ["taste", "rank"]).select(
                    columns
                )
            )
        num_ranks = self.bought.count() + places * self.customers.count()
        num_partitions = max(
            candidates.sparkSession.sparkContext.defaultParallelism,
            num_ranks // _RANKS_PER_TASK,
        )
        # Spark also applies the window limit map-side, so few rows per customer are shuffled.
        rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"), "sku")
        return (
            candidates.repartition(num_partitions, "customer_id", "sku")
            .groupBy("customer_id", "sku")
            .agg(F.max("score").alias("score"))
            .join(_disable_broadcast(self.bought), ["customer_id", "sku"], "left_anti")
            .select(
                "customer_id", F.row_number().over(rank_window).alias("place"), "sku"
            )
            .filter(F.col("place") <= places)
        )

    def wanted_ranks(self, places: int) -> DataFrame:
        """Return one row per customer and candidate `rank`, from 1 to `purchases` + `places`."""
        max_rank = F.col("purchases") + places
        first_rank = F.col("first_rank")
        ranks = F.sequence(
            first_rank, F.least(first_rank + RANKS_PER_CHUNK - 1, max_rank)
        )
        return (
            self.customers.withColumn(
                "first_rank",
                F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_CHUNK))),
            )
            .repartition("customer_id", "first_rank")
            .select("customer_id", "taste", F.explode(ranks).alias("rank"))
        )


def sku_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 21,
    places: int = 10,
) -> DataFrame:
    """Recommend ten new SKUs to each customer and evaluate against a bestseller baseline."""
    is_training = is_delivered_by(
        F.date_sub(read_date_range(spark, data_dir).last, held_out_days)
    )
    baskets = build_baskets(
        read_sales(spark, data_dir), keep=["customer_id", "batch_date"]
    )
    model = Recommender.fit(baskets.filter(is_training))
    holdout_purchases = _disable_broadcast(
        _count_purchases(baskets.filter(~is_training))
    )

    def evaluate(personalized: bool) -> tuple[DataFrame, int]:
        recommendations = materialize(model.recommend(places, personalized))
        return (
            recommendations,
            recommendations.join(holdout_purchases, ["customer_id", "sku"]).count(),
        )

    (recommendations, hits), (_, bestseller_hits) = run_concurrently(
        spark, lambda: evaluate(personalized=True), lambda: evaluate(personalized=False)
    )
    metrics = {"hits": hits, "bestseller_hits": bestseller_hits}
    log_model_metrics(spark, output_dir, "recommendations", metrics)
    return recommendations


def _count_purchases(baskets: DataFrame) -> DataFrame:
    basket_items = baskets.select("customer_id", F.explode("skus").alias("sku"))
    return basket_items.groupBy("customer_id", "sku").agg(F.count("*").alias("baskets"))


def _disable_broadcast(purchases: DataFrame) -> DataFrame:
    """Add a sort-merge join hint.

    Customer-SKU pairs compress so well that millions of rows can look small enough to broadcast.
    """
    return purchases.hint("merge")


def _ranked(scores: DataFrame, partition_cols: list[str]) -> DataFrame:
    return materialize(
        with_running_totals_and_lags(
            scores, partition_cols, [F.desc("score"), "sku"], {"rank": F.lit(1)}
        )
    )

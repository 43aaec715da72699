"""Build a review queue of customers and linked account clusters with anomalous refunds.

A high score warrants review but does not prove abuse: accounts can be linked by a placeholder
email, and a legitimate customer can have many refunds by chance.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double, safe_divide, total
from tillbook.operators.joins import lookup_join
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.reports.identities import resolve_identities
from tillbook.sources.sales import read_net_sales
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import materialize, run_concurrently

SIGNALS = ("refunded", "mostly_refunded", "over_refunded")
# Relative variance of the refund rate among legitimate customers (about a third either way).
_RATE_VARIANCE = 0.1
# Lower bound of each score band used to aggregate reviews.
SCORE_BANDS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0)


def compute_abuse_scores(net_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Score and rank every account with sales and every cluster of multiple such accounts.

    Three signals are counted: sales with any amount refunded, with more than half refunded, and
    with more refunded than was paid. Each count is compared with the expected count for sales of
    the same channel and basket size. The score is the sum of the log-likelihood scores of the
    excess counts, and `main_signal` is the largest contributor.
    """
    accounts, clusters = run_concurrently(
        customers.sparkSession,
        lambda: _aggregate_account_signals(net_sales),
        lambda: resolve_identities(customers).filter(F.col("cluster_size") > 1),
    )
    metric_cols = [name for name in accounts.columns if name != "customer_id"]
    cluster_totals = (
        accounts.join(clusters, "customer_id")
        .groupBy(F.col("cluster_id").alias("customer_id"))
        .agg(*[total(name).alias(name) for name in metric_cols])
        .filter(F.col("accounts") > 1)
    )
    subjects = accounts.withColumn("subject", F.lit("account")).unionByName(
        cluster_totals.withColumn("subject", F.lit("linked_accounts"))
    )
    signal_scores = {signal: _log_likelihood_score(signal) for signal in SIGNALS}
    top_signal = F.greatest(
        *[
            F.struct(score.alias("evidence"), F.lit(signal).alias("signal"))
            for signal, score in signal_scores.items()
        ]
    )
    scored_df = subjects.withColumn(
        "score", F.round(sum(signal_scores.values()), 6)
    ).select(
        "subject",
        "customer_id",
        "accounts",
        "orders",
        "gross",
        "refunds_amount",
        *[F.col(signal).alias(f"{signal}_orders") for signal in SIGNALS],
        F.round("expected_refunded", 6).alias("expected_refunded_orders"),
        "score",
        F.when(F.col("score") > 0, top_signal["signal"]).alias("main_signal"),
    )
    sort_order = [F.desc("score"), "subject", "customer_id"]
    return with_running_totals_and_lags(
        scored_df, [], sort_order, running={"place": F.lit(1)}
    )


def compute_review_yield(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the total, reviewed and confirmed abusive accounts in each score band.

    Uses each account's latest review that has a verdict. Reviews are not a random sample, and
    unreviewed accounts may still be abusive, so `confirmed_share` covers reviewed accounts only.
    """
    latest_verdicts = (
        reviews.dropna(subset=["customer_id", "is_abuse"])
        .groupBy("customer_id")
        .agg(
            F.max_by("is_abuse", F.struct("reviewed_on", "review_id")).alias("is_abuse")
        )
    )
    band = F.array_max(
        F.filter(F.lit(list(SCORE_BANDS)), lambda bound: bound <= F.col("score"))
    )
    return (
        scores.filter(F.col("subject") == "account")
        .join(latest_verdicts, "customer_id", "left")
        .groupBy(band.alias("least_score"))
        .agg(
            F.count("*").alias("accounts"),
            F.count("is_abuse").alias("reviewed"),
            F.count_if("is_abuse").alias("confirmed"),
        )
        .withColumn("confirmed_share", safe_divide("confirmed", "reviewed"))
    )


def refund_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and linked account clusters on anomalous refunds for manual review."""
    customers = TableReader(spark, data_dir)["customers"]
    return cast_decimals_to_double(
        compute_abuse_scores(read_net_sales(spark, data_dir), customers)
    )


def refund_abuse_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confirmed abuse rate per score band to help choose a review threshold."""
    reviews = TableReader(spark, data_dir)["refund_reviews"]
    return compute_review_yield(refund_abuse_scores(spark, data_dir), reviews)


def _aggregate_account_signals(net_sales: DataFrame) -> DataFrame:
    """Aggregate totals and the observed and expected count of each signal per account."""
    refunded = -F.col("refunds_amount")
    gross = F.greatest("gross", F.lit(0))
    signals = zip(SIGNALS, (refunded > 0, refunded * 2 > gross, refunded > gross))
    peer_group = F.struct("channel", F.floor(F.log2("line_count")).alias("basket_size"))
    account_peer_totals = materialize(
        net_sales.groupBy("customer_id", peer_group.alias("peers")).agg(
            F.count("*").alias("orders"),
            total("gross").alias("gross"),
            total("refunds_amount").alias("refunds_amount"),
            *[F.count_if(condition).alias(signal) for signal, condition in signals],
        )
    )
    peer_rates = account_peer_totals.groupBy("peers").agg(
        *[
            safe_divide(total(signal), total("orders")).alias(f"{signal}_rate")
            for signal in SIGNALS
        ]
    )
    return materialize(
        lookup_join(account_peer_totals, peer_rates, ["peers"])
        .groupBy("customer_id")
        .agg(
            *[
                total(name).alias(name)
                for name in ("orders", "gross", "refunds_amount", *SIGNALS)
            ],
            *[
                total(F.col("orders") * F.col(f"{s}_rate")).alias(f"expected_{s}")
                for s in SIGNALS
            ],
        )
        .withColumn("accounts", F.lit(1))
    )


def _log_likelihood_score(signal: str) -> Column:
    """Return the Poisson log-likelihood ratio if the count exceeds its expected value, else 0.

    Refund rates also vary among legitimate customers, so the ratio is divided by an overdispersion
    factor that grows with the expected count. Otherwise, a high-volume account would top the queue
    with a rate only slightly above normal.
    """
    observed = F.col(signal)
    expected = F.col(f"expected_{signal}")
    llr = observed * F.log(safe_divide(observed, expected)) - (observed - expected)
    return F.when(observed > expected, llr / (1 + expected * _RATE_VARIANCE)).otherwise(
        0.0
    )

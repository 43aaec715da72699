"""Predict which customers will repurchase soon and which are likely to churn."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models.holdout import (
    evaluate_classifier,
    predict_probability,
    log_model_metrics,
    is_delivered_by,
)
from tillbook.sources.sales import read_sales, read_date_range
from tillbook.storage.workspace import materialize

# Decay constants for recency-weighted order counts: a weight falls to 1/e after this many days.
_LOOKBACK_DAYS = (7, 28)


def predict_repurchase(
    sales: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Predict repurchase probability within the horizon for customers with a sale by the cutoff.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the
    cutoff. The training and scoring snapshots are computed in a single aggregation.
    """
    as_of_dates = F.create_map(
        F.lit(True), F.date_sub(cutoff, horizon_days), F.lit(False), cutoff
    )
    age_days = F.when(
        is_delivered_by(F.col("as_of")), F.datediff("as_of", "batch_date")
    )
    features = {
        "log_orders": F.log(F.count(age_days)),
        "log_recency": F.log1p(F.min(age_days)),
        "log_tenure": F.log1p(F.max(age_days)),
        # Expected number of orders since the last one, given the customer's historical order rate.
        "log_orders_missed": F.log1p(
            F.count(age_days) * F.min(age_days) / (F.max(age_days) + 1)
        ),
        **{
            f"log_orders_{days}d": F.log1p(F.sum(F.exp(-age_days / days)))
            for days in _LOOKBACK_DAYS
        },
    }
    customer_features = materialize(
        sales.select(
            "customer_id",
            "batch_date",
            F.explode(as_of_dates).alias("training", "as_of"),
        )
        .filter(is_delivered_by(F.date_add("as_of", horizon_days)))
        .groupBy("customer_id", "training")
        .agg(
            F.count(age_days).alias("past_orders"),
            F.bool_or(age_days.isNull()).alias("bought_again"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(F.col("past_orders") > 0)
    )
    predictions = predict_probability(
        customer_features.filter("training"),
        customer_features.filter(~F.col("training")),
        label="bought_again",
        numbers=list(features),
    )
    return predictions.select(
        "customer_id", "past_orders", "bought_again", "probability"
    )


def customer_repurchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 21,
) -> DataFrame:
    """Predict who will repurchase within three weeks and evaluate on the last three weeks."""
    cutoff = F.date_sub(read_date_range(spark, data_dir).last, held_out_days)
    predictions = predict_repurchase(read_sales(spark, data_dir), cutoff, held_out_days)
    metrics = evaluate_classifier(predictions, "bought_again", "probability")
    log_model_metrics(spark, output_dir, "repurchase", metrics)
    return predictions

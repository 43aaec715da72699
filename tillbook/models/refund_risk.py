"""Predict the refund probability of new orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.baskets import accepted_skus
from tillbook.functions.money import zero_if_null, total
from tillbook.models.holdout import (
    evaluate_classifier,
    predict_probability,
    log_model_metrics,
    is_delivered_by,
)
from tillbook.operators.joins import hash_lookup_join
from tillbook.schemas import STRING
from tillbook.sources.sales import read_net_sales, read_date_range
from tillbook.storage.sizes import get_shuffle_partitions
from tillbook.storage.workspace import materialize

# Smoothing priors: a customer's or SKU's own refund rate gets 50% weight at this many orders.
_CUSTOMER_PRIOR_ORDERS = 15
_ARTICLE_PRIOR_ORDERS = 100


def refund_risk(net_sales: DataFrame, cutoff: Column) -> DataFrame:
    """Return the `refunded` label and predicted `risk` for each sale after the cutoff.

    Features are the channel, city, time of day, basket size and value, and the historical refund
    rates of the customer and the SKUs.
    """
    sales = materialize(
        net_sales.select(
            "order_id",
            "customer_id",
            "channel",
            "city",
            F.floor(F.hour("created_at") / 3).cast(STRING).alias("time_of_day"),
            F.log("line_count").alias("log_lines"),
            F.log1p(F.greatest("gross", F.lit(0))).alias("log_gross"),
            accepted_skus().alias("skus"),
            is_delivered_by(cutoff).alias("known"),
            (F.col("refund_rows") > 0).alias("refunded"),
        )
    )
    base_rate = (
        sales.filter("known")
        .agg(zero_if_null(F.avg(F.col("refunded").cast("int"))))
        .first()[0]
    )
    order_skus = sales.select(
        "order_id", "known", "refunded", F.explode_outer("skus").alias("sku")
    )
    basket_features = (
        _with_excess_rate(order_skus, "sku", base_rate, _ARTICLE_PRIOR_ORDERS)
        # Repartition first, or partial aggregation would run in join tasks skewed by bestsellers.
        .repartition(get_shuffle_partitions(sales.sparkSession), "order_id")
        .groupBy("order_id")
        .agg(
            F.max("excess").alias("worst_article"),
            F.avg("excess").alias("mean_article"),
        )
    )
    encoded_sales = _with_excess_rate(
        sales, "customer_id", base_rate, _CUSTOMER_PRIOR_ORDERS
    )
    features = materialize(encoded_sales.drop("skus").join(basket_features, "order_id"))
    predictions = predict_probability(
        features.filter("known"),
        features.filter(~F.col("known")),
        label="refunded",
        numbers=["log_lines", "log_gross", "excess", "worst_article", "mean_article"],
        categories=["channel", "city", "time_of_day"],
    )
    return predictions.select(
        "order_id", "refunded", F.col("probability").alias("risk")
    )


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 21,
) -> DataFrame:
    """Train a refund risk model on earlier orders and evaluate it on the most recent weeks."""
    cutoff = F.date_sub(read_date_range(spark, data_dir).last, held_out_days)
    predictions = refund_risk(read_net_sales(spark, data_dir), cutoff)
    log_model_metrics(
        spark,
        output_dir,
        "refund_risk",
        evaluate_classifier(predictions, "refunded", "risk"),
    )
    return predictions


def _with_excess_rate(
    df: DataFrame, key: str, base_rate: float, prior_orders: int
) -> DataFrame:
    """Add `excess`, the key's smoothed refund rate in the training data minus the base rate.

    Uses leave-one-out target encoding: a training row's own label is excluded to prevent leakage.
    """
    residual = F.when(F.col("known"), F.col("refunded").cast("int") - base_rate)
    key_stats = df.filter("known").groupBy(key)
    key_stats = key_stats.agg(
        F.count("*").alias("orders"), total(residual).alias("surprise")
    )
    other_orders = F.col("orders") - F.col("known").cast("int")
    excess = (F.col("surprise") - zero_if_null(residual)) / (
        other_orders + prior_orders
    )
    return (
        hash_lookup_join(df, materialize(key_stats), [key], how="left")
        .withColumn("excess", zero_if_null(excess))
        .drop("orders", "surprise")
    )

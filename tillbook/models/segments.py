"""Customer segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import safe_divide, total
from tillbook.operators.cleaning import get_active_accounts
from tillbook.schemas import LONG
from tillbook.sources.sales import read_sales, read_date_range
from tillbook.sources.tables import TableReader
from tillbook.storage.sizes import fits_broadcast, get_shuffle_partitions
from tillbook.storage.workspace import materialize


def build_customer_features(sales: DataFrame, today: Column) -> DataFrame:
    """Compute each customer's recency in days, order count, mean gross and share of app orders."""
    return sales.groupBy("customer_id").agg(
        F.datediff(today, F.max("batch_date")).cast(LONG).alias("recency_days"),
        F.count("*").alias("orders"),
        safe_divide(total("gross"), F.count("*")).alias("mean_gross"),
        safe_divide(F.count_if(F.col("channel") == "app"), F.count("*")).alias(
            "app_share"
        ),
    )


def assign_segments(
    features: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add a `segment` by k-means on standardised features, log-scaling counts and amounts first."""
    features = materialize(features)
    feature_cols = [
        F.col("recency_days"),
        F.log("orders"),
        F.log1p(F.greatest("mean_gross", F.lit(0))),
        F.col("app_share"),
    ]
    stats = features.agg(
        *[
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
            for c in feature_cols
        ]
    ).first()
    scaled = [
        (c - mean) / std
        for c, (mean, std, varies) in zip(feature_cols, stats)
        if varies
    ]
    if not scaled:
        return features.withColumn("segment", F.lit(0))
    vectors = features.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by recency, frequency, basket value and channel."""
    sales = read_sales(spark, data_dir)
    if not fits_broadcast(
        get_active_accounts(TableReader(spark, data_dir)["customers"])
    ):
        # Without this, each task that sorts sales would also hold aggregation state per customer.
        # Including the batch date stops a guest account from skewing one partition.
        sales = sales.repartition(
            get_shuffle_partitions(spark), "customer_id", "batch_date"
        )
    return assign_segments(
        build_customer_features(sales, read_date_range(spark, data_dir).last)
    )

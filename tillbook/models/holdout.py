"""Time-based holdout helpers: train on earlier daily batches and evaluate on later ones."""

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.storage import files
from tillbook.storage.workspace import resolve_output_dir

logger = logging.getLogger(__name__)

# Number of probability bins, which bounds the size of the histogram used for the ROC curve.
_PROBABILITY_STEPS = 10_000


def is_delivered_by(cutoff: Column) -> Column:
    """Return whether a row's batch arrived by the cutoff, making it eligible for training."""
    return F.col("batch_date") <= cutoff


def predict_probability(
    train_df: DataFrame,
    test_df: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on the boolean `label` and add `probability` to `test_df`.

    Numeric features (`numbers`) must not be null. Categorical features (`categories`) are hashed,
    so nulls, unseen values and high cardinality are supported. Falls back to the smoothed base
    rate if `train_df` is empty or contains only one class.
    """
    num_examples, num_positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_examples):
        return test_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )

    def with_features(df: DataFrame) -> DataFrame:
        input_cols = list(numbers)
        if categories:
            hasher = FeatureHasher(
                numFeatures=2048, inputCols=list(categories), outputCol="hashed"
            )
            df = hasher.transform(df)
            input_cols = [*input_cols, "hashed"]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)

    labeled_df = with_features(train_df).select(
        "features", F.col(label).cast("int").alias("label")
    )
    # Regularization is worth a fixed number of examples, so it weakens as the training set grows.
    model = LogisticRegression(regParam=10 / num_examples, maxIter=50, tol=1e-4).fit(
        labeled_df
    )
    predictions = model.transform(with_features(test_df))
    return predictions.select(
        *test_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_classifier(
    df: DataFrame, label: str, probability_col: str
) -> dict[str, float | None]:
    """Return the row count, ROC AUC, and predicted and actual positive rates."""
    bins = (
        df.groupBy(F.floor(F.col(probability_col) * _PROBABILITY_STEPS).alias("step"))
        .agg(F.count_if(label), F.count_if(~F.col(label)), total(probability_col))
        .collect()
    )
    positives = negatives = concordant_pairs = expected_positives = 0
    for _, bin_positives, bin_negatives, bin_expected_positives in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        expected_positives += bin_expected_positives
    row_count = positives + negatives
    total_pairs = positives * negatives
    return {
        "rows": row_count,
        "area_under_roc": concordant_pairs / total_pairs if total_pairs else None,
        "predicted_share": expected_positives / row_count if row_count else None,
        "actual_share": positives / row_count if row_count else None,
    }


def log_model_metrics(
    spark: SparkSession,
    output_dir: str | None,
    model_name: str,
    metrics: Mapping[str, float | None],
) -> None:
    """Log a model's holdout metrics and write them to a new JSON file in `quality/<model_name>`."""
    logger.info("%s on held-out days: %s", model_name, metrics)
    metrics_dir = f"{resolve_output_dir(spark, output_dir)}/quality/{model_name}"
    run_number = len(list(files.list_visible_names(spark, metrics_dir))) + 1
    files.create_text_file_atomically(
        spark, f"{metrics_dir}/{run_number}.json", json.dumps(metrics)
    )

"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`. All but the last preserve the input columns, including
any extra ones, and each handles nulls in any column, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import unique_column_name
from tillbook.llm.jobs import held_out, compute_packing_layout, read_table
from tillbook.llm.language import filter_by_language_score, train_language_model
from tillbook.llm.line_dedup import drop_frequent_lines
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.pii import redact_personal_data, train_detector
from tillbook.llm.pii_examples import generate_synthetic_examples
from tillbook.storage.workspace import IterationCheckpointer


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `lang` and drop documents with no letters or no recognised language."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~held_out()))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Rows are kept even if no text remains."""
    line_stats_col = unique_column_name("lines", docs)
    return _recompute_n_chars(
        drop_frequent_lines(docs, into=line_stats_col).drop(line_stats_col)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags such as `<EMAIL>`. No rows are dropped."""
    return _recompute_n_chars(
        redact_personal_data(docs, train_detector(generate_synthetic_examples(spark)))
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack documents into 2,048-token sequences, returning one row per piece."""
    return compute_packing_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("minhash_near_dedup", near_dedup),
    ("pii", redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed to Parquet and released once the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))

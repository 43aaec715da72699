"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import MissingInputError
from tillbook.llm import warc
from tillbook.llm.embedding_dedup import find_embedding_duplicates
from tillbook.llm.language import identify_language, train_language_model
from tillbook.llm.line_dedup import drop_frequent_lines
from tillbook.llm.near_dedup import find_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.pieces import encode_pieces
from tillbook.llm.pii import find_personal_data, train_detector
from tillbook.llm.pii_candidates import KINDS
from tillbook.llm.pii_examples import generate_synthetic_examples
from tillbook.llm.url_filter import UrlRule, classify_urls
from tillbook.storage.workspace import resolve_output_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `pages` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def held_out() -> Column:
    """Return whether a document is in the language model's 20% holdout set; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def compute_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the 2,048-token sequences and a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences by similarity, returning one row per chunk."""
    return compute_packing_layout(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back with verification and return record metadata."""
    archive_dir = resolve_output_dir(spark, output_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the keywords in its URL."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules=URL_RULES)
    return classified.select("page_id", "judgement.*").withColumn(
        "terms", F.array_join("terms", ",")
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return counts and a digest of the cleaned text."""
    cleaned = drop_frequent_lines(read_table(spark, data_dir, "documents"))
    text_digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "lines.*", text_digest.alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75% of their five-word shingles, and keep the first per group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII `spans`. The counts and digest cover only strict matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    detector = train_detector(generate_synthetic_examples(spark))
    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_personal_data(
        read_table(spark, data_dir, "documents"), detector
    ).select(
        "doc_id",
        *[count_strict_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and decode them to check the round trip."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model_path)
    return encoded.withColumn("n_pieces", F.size("ids").cast("long"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings with cosine similarity >= 0.93, and keep the first per group."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents, and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )

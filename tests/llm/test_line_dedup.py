"""Tests that the perfect hash is minimal and line deduplication matches exact line counting."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm import duckdb_sql, jobs
from tillbook.llm.line_dedup import build_line_index, drop_frequent_lines
from tillbook.llm.perfect_hash import CountTable


def reference_line_dedup(texts, least):
    def normalize(line):
        return line.encode().strip().lower()

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    for text, lines in zip(texts, doc_lines):
        retained_lines = [line for line in lines if doc_freq[normalize(line)] < least]
        yield text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("keys", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_returns_zero_for_unknown_keys(keys):
    rng = np.random.default_rng(keys)
    high, low, unknown_low = rng.integers(0, 2**64, (3, keys), np.uint64)
    high[-1] = high[0]
    counts = rng.integers(1, 2 * keys + 1, keys)
    serialized = CountTable.build(high, low, counts).to_row()
    index = CountTable.from_row(serialized)
    assert sorted(index.slots(high, low)) == list(range(keys))
    assert index.probe(high, low).tolist() == counts.tolist()
    assert not index.probe(high, unknown_low).any()
    assert 8 * len(serialized["bits"]) < 3.5 * keys + 512


@pytest.mark.usefixtures("either_plan")
def test_boilerplate_removal_job_matches_duckdb(spark, medium_dir):
    result_df = jobs.boilerplate_removal(spark, medium_dir)
    assert_matches_duckdb(result_df, medium_dir, duckdb_sql.BOILERPLATE_REMOVAL)


@pytest.mark.usefixtures("either_plan")
def test_handles_edge_case_rows_and_skewed_line_frequencies(spark):
    texts = [f"own {n}\n\t MENU \r\n\nÉté\nmenu" for n in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "été",
        "\u00a0menu",
        "only twice\n" * 9,
        "only twice",
        "thrice",
        "thrice\n",
    ]
    texts += [
        "\n".join(f"{n}\nmenu" for n in range(60_000)),
        "Thrice\nnull id",
        "menu",
        "menu",
        "new",
    ]
    ids = [*range(len(texts) - 4), None, -1, -1, -1]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "_dropped", "_row", "shard", "lines"
    )
    cleaned_df = drop_frequent_lines(docs, least_documents=3)
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "_dropped", "text", "lines.*"),
        [
            (doc_id, "mine", *row)
            for doc_id, row in zip(ids, reference_line_dedup(texts, 3))
        ],
    )


@pytest.mark.usefixtures("either_plan")
def test_index_is_reusable_across_corpora_and_thresholds(spark):
    index = build_line_index(documents(spark, ["a\nb", "a\nb", "a"]), n_shards=5)
    new_docs = documents(spark, ["a\nb\nc\nd\ne"])
    assert drop_frequent_lines(new_docs, 3, index).first().text == "b\nc\nd\ne"
    assert drop_frequent_lines(new_docs, 1, index).first().text == "c\nd\ne"


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_corpus_is_unchanged(spark, texts):
    assert_rows_equal(
        drop_frequent_lines(documents(spark, texts)).drop("lines"), enumerate(texts)
    )

"""Tests that near-deduplication finds the same connected components as brute-force comparison."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    reference_components,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm import duckdb_sql, jobs
from tillbook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillbook.llm.shingles import compute_min_max_signatures, compute_shingle_sets


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_near_duplicates(texts):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return [
        (n, len(shingle_set), component_ids[n], component_ids[n] == n)
        for n, shingle_set in enumerate(shingle_sets)
    ]


def make_text_with_shingles(start, shingle_count, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(start, start + shingle_count + 4))


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_near_duplicate_groups_job_matches_duckdb(spark, small_dir):
    groups_df = jobs.near_duplicate_groups(spark, small_dir)
    assert_matches_duckdb(groups_df, small_dir, duckdb_sql.NEAR_DUPLICATE_GROUPS)


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    long_text = generate_text(1, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "X",
        "a b",
        "A\x0b B ",
        "a b c",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 9, 0),
    ]
    texts += [
        make_text_with_shingles(0, 75),
        make_text_with_shingles(0, 100),
        make_text_with_shingles(0, 74, "v"),
        make_text_with_shingles(0, 100, "v"),
    ]
    texts += [
        make_text_with_shingles(10 * step, 100, "chain") for step in (5, 2, 0, 3, 1, 4)
    ] + ["la " * 50, "la " * 5]
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "payload", "group", "kept"
    )
    assert_rows_equal(find_near_duplicates(docs), brute_force_near_duplicates(texts))


@pytest.mark.usefixtures("as_if_large")
def test_multi_block_groups_match_brute_force(spark):
    original_text = generate_text(2, 120)
    other_text = generate_text(3, 200)
    # The variants are too dissimilar to match each other, but match the original, which comes last.
    texts = [apply_random_edits(original_text, 3, seed) for seed in range(70)] + [
        original_text
    ]
    texts += [apply_random_edits(other_text, seed % 9, seed) for seed in range(90)]
    texts += ["a copy of the same text"] * 80
    result_df = find_near_duplicates(documents(spark, texts), block_bytes=50_000)
    assert_rows_equal(result_df, brute_force_near_duplicates(texts))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(4, 80)
    other_text = generate_text(5, 80)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 0)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
    ]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "count", "_route"
    )
    docs = docs.select("text", "kept", "doc_id", "count", "_route", "`dotted.name`")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"), [(n, "mine") for n in (2, None, 7, 8)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    paired_texts = [
        make_text_with_shingles(start, 2, f"p{n}-")
        for n in range(3000)
        for start in (0, 1)
    ]
    signatures = compute_min_max_signatures(
        *compute_shingle_sets(pa.array(paired_texts), 5), permutations=50
    )
    matches = signatures[0::2] == signatures[1::2]
    assert matches[:, :50].mean() == pytest.approx(1 / 3, abs=0.005)
    assert matches[:, 50:].mean() == pytest.approx(1 / 3, abs=0.005)
    assert matches.mean(axis=1).var() < 0.7 * (1 / 3) * (2 / 3) / 100

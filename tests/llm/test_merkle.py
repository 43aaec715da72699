"""Tests that Merkle root hashes identify identical texts and tree diffs locate edits."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm.merkle import compare_trees, fingerprint_documents, locate_edits

PARAGRAPHS = [f"\U0001f600 {generate_text(n, 6)}" for n in range(200)]
TEXT = "\n".join(PARAGRAPHS)


def split_sentences(text):
    return re.split(r"\n|(?<=[.!?]) ", text)


def reference_root_hash(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaves = [
            sha256(f"sentence:{sentence}".encode()).hexdigest()
            for sentence in split_sentences(paragraph)
        ]
        digest = sha256(f"paragraph:{''.join(leaves)}".encode()).hexdigest()
        sections[-1] += digest
        if not paragraph or digest[0] in "01":
            sections.append("")
    digests = [
        sha256(f"section:{section}".encode()).hexdigest()
        for section in sections
        if section
    ]
    return sha256(f"root:{''.join(digests)}".encode()).hexdigest()


def collect_edits(spark, pairs):
    old_df, new_df = (
        fingerprint_documents(documents(spark, texts)) for texts in zip(*pairs)
    )
    return sorted(locate_edits(old_df, new_df).collect())


def test_root_hashes_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, TEXT, TEXT + "\n", "one line " * 200_000]
    texts += ["a. b", "a.\nb", "a.  b", "a. b? ", "a. b?", "Short é. " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * len(texts)]), "tree"
    )
    roots_df = fingerprint_documents(docs).select("tree.root")
    assert_rows_equal(roots_df, [(reference_root_hash(text),) for text in texts])
    assert roots_df.distinct().count() == len({text or "" for text in texts})


def test_insertion_changes_at_most_one_section_digest(spark):
    rows = fingerprint_documents(
        documents(spark, [TEXT, f"A new opening\n{TEXT}"])
    ).collect()
    old_digests, new_digests = (
        {section.digest for section in row.tree.sections} for row in rows
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 1


def test_edit_spans_use_code_point_offsets(spark):
    edited_text = "\n".join(
        [*PARAGRAPHS[:50], "é new", *PARAGRAPHS[51:120], *PARAGRAPHS[121:]]
    )
    pairs = [
        (TEXT, edited_text),
        (TEXT, TEXT),
        (None, ""),
        ("a\nb", "b\na"),
        ("a", "b"),
        ("a\nb", "a\nc"),
    ]
    edit, *other_edits = collect_edits(spark, pairs)
    assert [TEXT[start:end] for start, end in edit.removed] == [
        PARAGRAPHS[50],
        PARAGRAPHS[120],
    ]
    assert [edited_text[start:end] for start, end in edit.added] == ["é new"]
    assert [row[1:3] for row in other_edits] == [
        (True, 1),
        (True, 1),
        (False, 1),
        (False, 0),
        (False, 0.5),
    ]


def test_edits_match_paragraph_multiset_difference(spark):
    rng = random.Random(3)

    def random_text(max_paragraphs):
        return "\n".join(
            rng.choices(
                ["", "a", "bb", *PARAGRAPHS[:9]], k=rng.randint(1, max_paragraphs)
            )
        )

    long_text = "\n".join(map(str, range(20_000)))
    pairs = [(random_text(30), random_text(30)) for _ in range(60)] + [
        (long_text, long_text[: len(long_text) // 2] + random_text(9))
    ]
    for (old, new), edit in zip(pairs, collect_edits(spark, pairs), strict=True):
        old_counts, new_counts = Counter(old.split("\n")), Counter(new.split("\n"))
        assert (
            Counter(old[start:end] for start, end in edit.removed)
            == old_counts - new_counts
        )
        assert (
            Counter(new[start:end] for start, end in edit.added)
            == new_counts - old_counts
        )
        shared_chars = sum(
            len(paragraph) + 1 for paragraph in (old_counts & new_counts).elements()
        )
        assert edit.likeness == pytest.approx(
            2 * shared_chars / (len(old) + len(new) + 2)
        )


def test_edits_within_paragraphs_have_sentence_granularity(spark):
    rng = random.Random(4)

    def random_text():
        return "".join(
            rng.choices(["é. ", "\U0001f600! ", "b? ", "c", " ", "\n"], k=25)
        )

    paragraph = " ".join(f"{generate_text(n, 8)}." for n in range(300))
    pairs = [
        (paragraph, paragraph.replace(generate_text(150, 8), "New")),
        *((random_text(), random_text()) for _ in range(60)),
    ]
    edits = collect_edits(spark, pairs)
    assert (
        len(edits[0].removed) == len(edits[0].added) == 1 and edits[0].likeness > 0.99
    )
    for (old, new), edit in zip(pairs, edits, strict=True):
        old_counts = Counter(split_sentences(old))
        new_counts = Counter(split_sentences(new))
        assert (
            Counter(old[start:end] for start, end in edit.removed)
            == old_counts - new_counts
        )
        assert (
            Counter(new[start:end] for start, end in edit.added)
            == new_counts - old_counts
        )
        assert edit.removed == sorted(edit.removed) and edit.added == sorted(edit.added)


def test_handles_null_trees_and_empty_input(spark):
    trees_df = fingerprint_documents(documents(spark, ["a"]))
    assert (
        trees_df.select(
            compare_trees("tree", F.when(F.col("doc_id") > 0, F.col("tree")))
        ).first()[0]
        is None
    )
    assert locate_edits(trees_df, fingerprint_documents(documents(spark, []))).isEmpty()


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))

"""Tests that each pipeline stage changes only the dirty records it targets."""

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal
from tillbook.storage.workspace import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {
    n: generate_text(n, 90) if n % 2 else generate_text(n, 90, ["zh", "qé", "ff"])
    for n in range(40)
}
# The email address is synthetic.
DIRTY_TEXTS = {
    **{
        100 + n: f"Accept all cookies\n{generate_text(100 + n, 90)}"
        for n in range(11, 31, 2)
    },
    201: None,
    203: "404 ---",
    205: CLEAN_TEXTS[1],
    207: CLEAN_TEXTS[3] + " more",
    209: generate_text(209, 90) + " someone@example.org",
    None: generate_text(211, 90),
}


def corpus(spark, texts_by_id):
    rows = [
        (
            doc_id,
            text,
            "zh" if doc_id and doc_id % 2 == 0 else "ka",
            None,
            text and len(text),
        )
        for doc_id, text in texts_by_id.items()
    ]
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "lines",
        "_lines",
        "spans",
        "kept",
        "language",
    )


def test_each_stage_changes_only_targeted_records(spark, tmp_path):
    expected = CLEAN_TEXTS | DIRTY_TEXTS
    docs_df = corpus(spark, expected)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    changes_by_stage = {
        "language_id": dict.fromkeys([201, 203]),
        "line_dedup": {100 + n: generate_text(100 + n, 90) for n in range(11, 31, 2)},
        "minhash_near_dedup": dict.fromkeys([205, 207]),
        "pii": {209: generate_text(209, 90) + " <EMAIL>"},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        expected = {
            doc_id: text
            for doc_id, text in (expected | changes_by_stage[name]).items()
            if text
        }
        assert result_df.dtypes == docs_df.dtypes
        assert_rows_equal(
            result_df.select("doc_id", "text", "n_chars", "lines"),
            [(doc_id, text, len(text), "mine") for doc_id, text in expected.items()],
        )
        docs_df = result_df
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(expected)
    assert_rows_equal(corpus_pipeline.packing(spark, docs_df, str(tmp_path)), pieces)


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_output_is_empty_without_valid_documents(spark, tmp_path, texts):
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

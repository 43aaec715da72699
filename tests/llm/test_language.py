"""Tests for language identification, including gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from tillbook.llm import jobs
from tillbook.llm.gru import PADDING, ByteNetwork
from tillbook.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two differ only in letter order.
SYLLABLES = {"abc": ["abc"], "cba": ["cba"], "ru": ["да", "нет", "мир"]}


def create_labelled_df(spark):
    rows = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    return table(
        spark,
        LABELLED_SCHEMA,
        [*rows, (None, None, "xx"), (1, "123", "yy"), (2, "abc", None)],
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_labelled_df(spark), updates=80)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.initial(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (7, 3))
    labels = np.array([0, 2, 1])
    symbols[4:, 1] = PADDING

    def loss(weights):
        return -np.log(
            weights.probabilities(symbols)[labels, :, np.arange(3)].T[
                symbols != PADDING
            ]
        ).mean()

    for name, grad in network.gradient(symbols, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=grad.shape)
        net_plus, net_minus = (
            network._replace(**{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        assert (loss(net_plus) - loss(net_minus)) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-5
        )


def test_network_ignores_padding_and_is_bidirectional():
    network = ByteNetwork.initial(3, 4, np.random.default_rng(0))
    symbols = np.array([[1, 2, 3, PADDING], [9, 2, 3, PADDING], [1, 2, 9, PADDING]]).T
    probs = network.probabilities(symbols)
    assert probs[:, :3] == pytest.approx(network.probabilities(symbols[:3]), abs=1e-6)
    assert not probs[:, 3].any()
    assert not np.allclose(probs[:, 1, 0], probs[:, 1, 1]) and not np.allclose(
        probs[:, 1, 0], probs[:, 1, 2]
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    rows = jobs.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "abc", "secret" if zlib.crc32(b"%d" % n) % 5 == 0 else None)
        for n in range(40)
    ]
    table(spark, LABELLED_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row[2:] for row in jobs.document_languages(spark, str(tmp_path)).collect()
    } == {("und", 0)}


def test_predicts_per_position_and_pools_over_full_text(spark, model):
    ((_, probs),) = model.label_windows(pa.array(["abc" * 64 + "cba" * 64]))
    position_labels = probs.argmax(axis=0).T.ravel()
    assert (position_labels[:192] == 0).mean() > 0.9 and (
        position_labels[192:] == 1
    ).mean() > 0.9
    prediction = (
        identify_language(documents(spark, ["abc" * 100_000 + "cba" * 300_000]), model)
        .first()
        .language
    )
    assert prediction.lang == "cba"
    assert prediction.probabilities == pytest.approx(
        {"abc": 0.25, "cba": 0.75, "ru": 0}, abs=0.03
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * 10),
        "language",
        "_pooled",
        "_language",
    )
    texts_with_letters = [
        text for text in EDGE_CASE_TEXTS if any(map(str.isalpha, text or ""))
    ]
    for row in identify_language(docs, model).collect():
        assert (
            (row.language.lang != "und")
            == (row.language.score > 0)
            == (row.text in texts_with_letters)
        )
    filtered_df = filter_by_language_score(docs, model, least_score=0.3)
    assert filtered_df.columns == docs.columns
    assert [row.text for row in filtered_df.collect()] == [
        text for text in texts_with_letters if text.isascii()
    ]
    assert identify_language(docs.limit(0), model).isEmpty()


def test_filter_drops_only_texts_without_dominant_known_language(spark, model):
    texts = [
        "abc" * 99,
        "abc" * 99 + "cba" * 99,
        "abc" * 99 + "cba" * 99 + "мир" * 50,
        "漢字" * 99,
    ]
    assert [
        row.doc_id
        for row in filter_by_language_score(documents(spark, texts), model).collect()
    ] == [0, 1]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    model_a, model_b = (
        train_language_model(
            create_labelled_df(spark).repartition(n), most_examples=40, updates=3
        )
        for n in (1, 5)
    )
    assert model_a.languages == model_b.languages == tuple(SYLLABLES)
    assert all(map(np.array_equal, model_a.network, model_b.network))

"""Tests that packing preserves all tokens, fills every sequence and clusters similar documents."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows
from tillbook.llm import jobs
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.packing import assemble_sequences, pack_documents
from tillbook.llm.tokenizing import build_word_encoder

FRAGMENTS = [
    *" \t\n\r.,'sSİΣé×\u0301\u00a0\u2003-1漢",
    "it",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def assert_contiguous_packing(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(name))
    encoder = build_word_encoder(Tokenizer.from_file(jobs.resolve_tokenizer_path(name)))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_token_ids_match()


def test_packed_pieces_job_emits_each_token_exactly_once(spark, small_dir, vocabulary):
    docs = read_table_rows(small_dir, "documents")
    expected = dict(
        zip(
            (d["doc_id"] for d in docs),
            reference_token_ids(vocabulary, [d["text"] for d in docs]),
        )
    )
    pieces = jobs.packed_pieces(spark, small_dir).collect()
    token_counts = Counter()
    assert_contiguous_packing(pieces, 2048)
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        "a" * 20_000,
        "no id",
        "same row",
        "same row",
    ]
    docs = documents(spark, texts, [*range(len(texts) - 3), None, 99, 99])
    docs = with_conflicting_columns(docs, "row", "end", "tokens", "offset", "curve_key")
    pieces = pack_documents(docs, vocabulary, end_id=1, sequence_length=100)
    assert_contiguous_packing(pieces.collect(), 100)
    sequences = assemble_sequences(pieces, 7, 100).orderBy("sequence_id").collect()
    token_stream = b"".join(row.ids[: 4 * row.n_tokens] for row in sequences)
    starts = sorted(
        4 * (100 * p.sequence_id + p.offset) for p in pieces.collect() if not p.start
    )
    unpacked = [
        token_stream[start:stop] for start, stop in zip(starts, [*starts[1:], None])
    ]
    assert sorted(unpacked) == sorted(
        ids.tobytes() for ids in reference_token_ids(vocabulary, texts)
    )


@pytest.mark.parametrize(
    "tokens, padded", [(3, [1, 1, 1, 7, 7, 7, 7, 7]), (4, [1, 1, 1, 1])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, vocabulary, tokens, padded
):
    pieces = pack_documents(
        documents(spark, [""] * tokens), vocabulary, 1, sequence_length=8
    )
    (sequence,) = assemble_sequences(pieces, pad_id=7, sequence_length=8).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == padded
    assert [doc.doc_id for doc in sequence.documents] == list(range(tokens))


def test_clusters_documents_by_topic_regardless_of_partitioning(spark, vocabulary):
    words = sorted(
        w[:-4]
        for w in Tokenizer.from_file(vocabulary).get_vocab()
        if w.endswith("</w>")
    )
    rng = np.random.default_rng(0)
    topics = rng.choice(
        [word for word in words if word.isascii() and word.isalpha()], (12, 40)
    )
    docs = documents(
        spark, [" ".join(rng.choice(topics[n % 12], 150)) for n in range(360)]
    )
    pieces = pack_documents(docs, vocabulary, 1).collect()
    topics_by_sequence = defaultdict(set)
    for piece in pieces:
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 12)
    # Packing in doc_id order would put all twelve topics in every sequence.
    assert np.mean([len(topic_ids) for topic_ids in topics_by_sequence.values()]) < 3
    assert_rows_equal(pack_documents(docs.repartition(3), vocabulary, 1), pieces)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).isEmpty()

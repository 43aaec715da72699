"""Tests that lattice encoding matches the `sentencepiece` package and round-trips on decode."""

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table_rows
from tillbook.llm import jobs
from tillbook.llm.piece_model import BYTE, NORMAL, UNKNOWN, parse_model
from tillbook.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tillbook.llm.suffix_array import occurrences

FRAGMENTS = [
    *"  ab=-.\n\t1é漢\u2581",
    " " * 9,
    "the",
    "ing",
    "tion",
    "====",
    "<s>",
    "<0x41>",
    "при",
]


@pytest.fixture(scope="module")
def model_file():
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)


def make_random_model(model_type, seed, byte_fallback=True):
    """Serialize a model with random pieces and scores, so BPE merge order is arbitrary and may tie."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    rng = random.Random(seed)
    texts = {
        *"\u2581abc",
        *("".join(rng.choices("\u2581abc", k=rng.randint(2, 5))) for _ in range(150)),
    }
    scores = [
        rng.randint(1, 40) if model_type == 2 else rng.uniform(1, 9) for _ in texts
    ]
    pieces = [
        encode_piece("<unk>", UNKNOWN),
        *(encode_piece(t, NORMAL, -s) for t, s in zip(sorted(texts), scores)),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", BYTE) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = bytes([24, model_type, 0x98, 2, byte_fallback])
    return (
        b"".join(pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, encode_field(1, b"identity"))
    )


def test_suffix_array_finds_all_occurrences():
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 4, 3000)
    lengths = rng.integers(1, 8, 200)
    patterns = rng.integers(1, 4, (200, 7), np.uint32) * (
        np.arange(7) < lengths[:, None]
    )
    text = bytes(symbols.tolist())
    expected = {
        (start, pattern_index)
        for pattern_index, pattern in enumerate(
            bytes(row.tolist()).rstrip(b"\0") for row in patterns
        )
        for start in range(len(text))
        if text.startswith(pattern, start)
    }
    assert sorted(zip(*occurrences(symbols, patterns, lengths))) == sorted(expected)


def test_codec_matches_sentencepiece_on_arbitrary_input(model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    codec = PieceCodec(parse_model(Path(model_file).read_bytes()))
    text_strategy = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map(
        "".join
    )
    ids_strategy = st.lists(
        st.sampled_from([0, 1, 2, 13, 35, 259, 28705]) | st.integers(259, 31999)
    )

    @settings(max_examples=120, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=5), st.lists(ids_strategy, min_size=5))
    def assert_matches_reference(texts, id_lists):
        assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
            texts, num_threads=1
        )
        decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
        assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]

    assert_matches_reference()


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_segmentation_matches_sentencepiece_on_random_models(model_type, seed):
    serialized = make_random_model(model_type, seed)
    rng = random.Random(seed)
    model = parse_model(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = ["".join(rng.choices("aaabbc é", k=rng.randint(0, 40))) for _ in range(400)]
    for text, ids in zip(texts, PieceCodec(model).encode(pa.array(texts)).to_pylist()):
        expected = reference.encode(text)
        # Permutations of the same unigram pieces score equally, so float rounding breaks the tie.
        assert ids == expected if model.is_bpe else sorted(ids) == sorted(expected)
        assert reference.decode(ids) == reference.decode(expected)


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="byte fallback"):
        parse_model(make_random_model(2, 0, byte_fallback=False))
    with pytest.raises(ValueError, match="BPE and unigram"):
        parse_model(make_random_model(3, 0))


def test_job_encodes_all_documents_losslessly(spark, medium_dir, model_file):
    docs = read_table_rows(medium_dir, "documents")
    reference = SentencePieceProcessor(model_file=model_file)
    expected = {doc["doc_id"]: reference.encode(doc["text"]) for doc in docs}
    rows = jobs.piece_ids(spark, medium_dir).collect()
    assert {row.doc_id: row.ids for row in rows if row.lossless} == expected


def test_edge_case_rows_round_trip(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "a" * 10_000, " " * 5_000]
    doc_ids = [None, *[1] * (len(texts) - 1)]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, texts, doc_ids), "ids", "lossless"),
        model_file,
    )
    reference = SentencePieceProcessor(model_file=model_file)
    assert [row.ids for row in encoded_df.collect()] == [
        reference.encode(text or "") for text in texts
    ]
    assert_rows_equal(
        decode_pieces(encoded_df, model_file),
        [(doc_id, text or "") for doc_id, text in zip(doc_ids, texts)],
    )


def test_handles_lossy_text_invalid_ids_and_empty_input(spark, model_file):
    assert (
        not encode_pieces(documents(spark, ["a\u2581b"]), model_file).first().lossless
    )
    ids_df = table(
        spark,
        "doc_id long, ids array<int>",
        enumerate([None, [], [None, -1, 10**6], [258]]),
    )
    decoded = [row.text for row in decode_pieces(ids_df, model_file).collect()]
    assert decoded == ["", "", " \u2047 " * 3, "\ufffd"]
    assert decode_pieces(
        encode_pieces(documents(spark, []), model_file), model_file
    ).isEmpty()

"""SentencePiece encoding and decoding of a corpus in a single pass, without a shuffle.

The `sentencepiece` package is only used to normalize text with the rules stored in the model. Token
IDs come from `piece_lattice`, which encodes each distinct word in a batch once.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillbook.llm import arrays
from tillbook.llm.batches import map_batches
from tillbook.llm.piece_lattice import PieceLattice
from tillbook.llm.piece_model import BYTE, CONTROL, UNKNOWN, PieceModel, parse_model
from tillbook.llm.words import CachedWordEncoder

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_MARK = " \N{DOUBLE QUESTION MARK} "
# The lattice uses about 200 bytes of memory per indexed character.
_INDEXED_BYTES = 512 << 10


def encode_pieces(docs: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Tokenize `text` and return `doc_id`, the token `ids` and a `lossless` round-trip flag.

    The IDs match SentencePiece's output, without BOS and EOS tokens. A text does not round-trip if
    the model's normalization changes it, if it contains U+2581 (which decodes as a space), or if it
    contains invalid UTF-8 bytes (each treated as U+FFFD).

    Null text is treated as empty and yields no IDs. Long text is not truncated. Rows are processed
    independently, including duplicates and rows with a null `doc_id`. Other columns are ignored,
    and empty input produces empty output.
    """
    broadcast_model = _broadcast_model(docs, model_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(PieceModel(*broadcast_model.value))
        for batch in arrays.split_batches(batches):
            texts = batch["text"].fill_null("")
            ids = codec.encode(texts)
            lossless = pc.equal(codec.decode(ids), texts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts_df, encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_pieces(df: DataFrame, model_file: str | os.PathLike) -> DataFrame:
    """Decode each row's token `ids` and return `doc_id` and `text`.

    A null or empty array decodes to an empty string, and control tokens are skipped. Null and
    out-of-vocabulary IDs decode as the unknown token, and invalid UTF-8 bytes become U+FFFD. Rows
    are handled as in `encode_pieces`.
    """
    broadcast_model = _broadcast_model(df, model_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(PieceModel(*broadcast_model.value))
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids_df = df.select(F.col("doc_id").cast("long"), "ids")
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


class PieceCodec:
    """Per-task SentencePiece encoder and decoder for Arrow batches."""

    def __init__(self, model: PieceModel):
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._lattice = PieceLattice(model)
        self._words = CachedWordEncoder(self._lattice.cuts(), self._encode_words)
        self._unknown = model.types.index(UNKNOWN)
        self._surfaces = pa.array(
            map(_piece_to_bytes, model.pieces, model.types), pa.large_binary()
        )
        adds_space = self._normalize("a").startswith(_SPACE_MARK)
        self._opens_text = np.array(
            [adds_space and piece[0] == _SPACE_MARK for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. `texts` must not contain nulls."""
        raw_bytes = texts.cast(pa.large_binary()).to_pylist()
        normalized = pa.array(map(self._normalize, raw_bytes), pa.large_string())
        return arrays.to_list_array(*self._words.encode(normalized))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row to text, stripping the leading space added during encoding."""
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        data, piece_offsets = arrays.flatten_bytes(self._surfaces.take(flat_ids))
        starts = piece_offsets[offsets[:-1]]
        stops = piece_offsets[offsets[1:]]
        non_empty = starts < stops
        first_pieces = (
            np.searchsorted(piece_offsets, starts[non_empty], side="right") - 1
        )
        starts[non_empty] += self._opens_text[flat_ids[first_pieces]]
        texts = (
            str(data[start:stop], "utf-8", "replace")
            for start, stop in zip(starts, stops)
        )
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        chunks = arrays.slice_bounds(arrays.byte_lengths(words), _INDEXED_BYTES)
        return pa.concat_arrays(
            [self._lattice.encode(words[chunk]) for chunk in chunks]
        )


def _broadcast_model(df: DataFrame, model_file: str | os.PathLike) -> Broadcast:
    """Parse and broadcast the model. Its size depends on the vocabulary, not the corpus."""
    model = parse_model(Path(model_file).read_bytes())
    return df.sparkSession.sparkContext.broadcast(tuple(model))


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    special_surfaces = {CONTROL: "", UNKNOWN: _UNKNOWN_MARK}
    return special_surfaces.get(piece_type, piece.replace(_SPACE_MARK, " ")).encode()

"""Pack documents into training sequences, placing similar documents next to each other.

Each document's tokens are hashed into a feature vector, projected to a few dimensions and mapped to
a position on a Hilbert curve. Documents are concatenated in that order and split every
`sequence_length` tokens, so only the final sequence needs padding.

Texts are tokenized once. Only keys and lengths are range-sorted, with the ID as a tiebreaker so
that any number of duplicates is distributed across tasks. Tokens are shuffled at most once.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm import arrays
from tillbook.llm.batches import BATCH_BYTES, map_batches
from tillbook.llm.hilbert import hilbert_keys
from tillbook.llm.tokenizing import build_word_encoder
from tillbook.operators.joins import lookup_join
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.storage.workspace import materialize

_TOKENIZED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, tokens binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)
_KEY_BITS = 60


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Split `docs` (`doc_id`, `text`) into pieces that fill sequences in Hilbert curve order.

    Each document is tokenized without special tokens, then `end_id` is appended. A piece holds
    `length` of the document's `doc_tokens` tokens, beginning at `start`, as little-endian 32-bit
    `ids`. It is placed at `offset` in `sequence_id`. Sequences are numbered from 0, regardless of
    input partitioning.

    Null or empty text produces only `end_id`, and long text spans multiple sequences. Every row is
    packed, including duplicates and rows with null IDs. Ties on `curve_key` are broken by `doc_id`.
    Invalid UTF-8 bytes are replaced with U+FFFD. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions from 2 to {_KEY_BITS}"
        )
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    token_dtype = "<u2" if max_token_id < 2**16 else "<u4"
    tokenize = partial(
        _tokenize_batches,
        # The broadcast size depends on the vocabulary, not on the corpus.
        definition=docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        dimensions=dimensions,
        stored_as=token_dtype,
    )
    tokenized = materialize(
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .transform(map_batches, tokenize, _TOKENIZED_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id())
    )
    end_offsets = with_running_totals_and_lags(
        tokenized.drop("tokens"),
        [],
        ["curve_key", "doc_id", "row"],
        running={"end": "doc_tokens"},
    )
    docs_with_offsets = lookup_join(
        tokenized, end_offsets.select("row", "end"), ["row"]
    )
    split_docs = partial(
        _split_into_pieces, sequence_length=sequence_length, stored_as=token_dtype
    )
    return map_batches(docs_with_offsets, split_docs, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `n_tokens` (before padding) and `documents`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("documents"),
    )


def compute_curve_keys(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return each document's Hilbert key from log-scaled token counts projected to `dimensions`."""
    ids = ids.copy()
    for doc_token_ids in np.split(ids, offsets[1:-1]):
        doc_token_ids.sort()
    is_run_boundary = np.diff(ids, prepend=-1, append=-1) != 0
    is_run_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_run_boundary)
    features = ids[run_offsets[:-1]]
    weights = 1 + np.log(np.diff(run_offsets))
    doc_starts = np.searchsorted(run_offsets, offsets[:-1])
    norms = np.sqrt(np.add.reduceat(weights**2, doc_starts))
    hashes = np.arange(ids.max() + 1, dtype=np.uint64)
    coords = []
    for _ in range(dimensions):
        hashes = arrays.mix64(hashes + np.uint64(1))
        projection = hashes.view(np.int64) * (np.sqrt(3) / 2**63)
        coords.append(
            np.add.reduceat(weights * projection[features], doc_starts) / norms
        )
    # Coordinates are roughly standard normal, so this logistic function makes them near uniform.
    uniform_coords = 1 / (1 + np.exp(-1.7 * np.stack(coords, axis=1)))
    bits = _KEY_BITS // dimensions
    return hilbert_keys((uniform_coords * (2**bits - 1)).astype(np.int64), bits)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    dimensions: int,
    stored_as: str,
) -> Iterator[pa.RecordBatch]:
    encoder = build_word_encoder(Tokenizer.from_str(definition.value))
    for batch in arrays.split_batches(batches, most=BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": compute_curve_keys(ids, offsets, dimensions),
                "doc_tokens": np.diff(offsets),
                "tokens": arrays.to_binary_array(ids.astype(stored_as), offsets),
            }
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], sequence_length: int, stored_as: str
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "tokens"):
        doc_ends = batch["end"].to_numpy()
        doc_lengths = batch["doc_tokens"].to_numpy()
        ids = arrays.flatten_bytes(batch["tokens"])[0].view(stored_as).astype("<u4")
        doc_starts = doc_ends - doc_lengths
        first_sequence_ids = doc_starts // sequence_length
        piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
        doc_indices = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(piece_counts)
        )
        sequence_ids = arrays.concat_ranges(first_sequence_ids, piece_counts)
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        piece_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - piece_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_starts - doc_starts[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": piece_starts % sequence_length,
                "curve_key": batch["curve_key"].take(doc_indices),
                "ids": arrays.to_binary_array(
                    ids, arrays.lengths_to_offsets(piece_lengths)
                ),
            }
        )

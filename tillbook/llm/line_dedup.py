"""Boilerplate removal: drop lines that occur in many documents.

Each distinct line in the corpus is counted by its 128-bit hash and stored in a sharded index. Each
shard is a minimal perfect hash over fingerprint and count arrays. Documents probe these arrays, so
individual lines are never shuffled or joined. The index is broadcast if it fits the session's
broadcast threshold. Otherwise, the line hashes are shuffled to the matching shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import unique_column_name
from tillbook.llm import arrays
from tillbook.llm.batches import limit_arrow_batch_size, map_batches
from tillbook.llm.expressions import let
from tillbook.llm.perfect_hash import CountTable
from tillbook.operators.joins import lookup_join
from tillbook.storage.sizes import fits_broadcast, get_shuffle_partitions
from tillbook.storage.workspace import materialize

_DOCUMENTS_PER_SHARD = 20_000
_SHARDS_PER_PARTITION = 4
_ROW_KEY_SCHEMA = "row struct<doc_id: long, text_hash: long>"


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of each line. `shards` can be persisted and reused on other corpora.

    `shards` has one row for each non-empty shard out of `n_shards`: the `shard` number, the sum
    of its counts as `probes`, and the columns of a `CountTable`.
    """

    shards: DataFrame
    n_shards: int


def build_line_index(docs: DataFrame, n_shards: int | None = None) -> LineIndex:
    """Index all lines in the `text` column. By default, the shard count scales with the row count.

    Lines are split on `\\n` and compared after ASCII whitespace trimming and ASCII lowercasing.
    Blank lines are not indexed. A line is counted once per row; duplicate rows count separately.
    """
    n_shards = n_shards or max(
        _SHARDS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
        docs.count() // _DOCUMENTS_PER_SHARD,
    )
    shards = (
        docs.select("text")
        .transform(map_batches, _iter_line_hashes, "high long, low long")
        .groupBy("high", "low")
        .count()
        .withColumn("shard", F.pmod("high", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(_build_shard, f"shard long, probes long, {CountTable.SCHEMA}")
    )
    return LineIndex(materialize(shards), n_shards)


def drop_frequent_lines(
    docs: DataFrame,
    least_documents: int = 10,
    index: LineIndex | None = None,
    into: str = "lines",
) -> DataFrame:
    """Remove lines from `text` whose document frequency in `index` is at least `least_documents`.

    If no index is given, one is built from `docs`. All rows are retained, with their remaining
    lines unchanged. A struct (`n_lines`, `n_dropped`) is written to the column named by `into`,
    replacing it if it exists. All other columns pass through.

    Null or empty text counts as one blank line and is left unchanged; text becomes empty if all its
    lines are removed. Text may have any length and `doc_id` may be null or duplicated. Empty input
    returns an empty DataFrame.
    """
    if least_documents < 1:
        raise ValueError("least_documents must be at least 1")
    index = index or build_line_index(docs)
    dropped_col = unique_column_name("dropped", docs)
    probe_index = (
        _probe_broadcast_index if fits_broadcast(index.shards) else _probe_sharded_index
    )
    flagged_docs = probe_index(docs, index, least_documents, dropped_col)
    n_dropped = F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long")
    n_lines = F.coalesce(F.array_size(F.split("text", "\n")), F.lit(1)).cast("long")
    return flagged_docs.withColumns(
        {
            into: F.struct(n_lines.alias("n_lines"), n_dropped.alias("n_dropped")),
            "text": F.when(n_dropped > 0, _remove_lines(F.col(dropped_col))).otherwise(
                F.col("text")
            ),
        }
    ).drop(dropped_col)


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split("text", "\n"), join_remaining_lines)


def _probe_broadcast_index(
    docs: DataFrame, index: LineIndex, least: int, into: str
) -> DataFrame:
    n_shards = index.n_shards
    rows = index.shards.collect()
    shards_bc = docs.sparkSession.sparkContext.broadcast(
        {row.shard: row.asDict() for row in rows}
    )

    @F.arrow_udf("array<int>")
    def find_frequent_lines(texts: pa.Array) -> pa.Array:
        lines = _hash_distinct_lines(texts)
        high, low = _get_hash_halves(lines)
        shard_ids = lines["high"].to_numpy() % n_shards
        counts = np.zeros(len(lines), np.int64)
        shard_order = np.argsort(shard_ids)
        for indices in np.split(
            shard_order, arrays.run_offsets(shard_ids[shard_order])[1:]
        )[:-1]:
            if row := shards_bc.value.get(shard_ids[indices[0]]):
                counts[indices] = CountTable.from_row(row).probe(
                    high[indices], low[indices]
                )
        frequent_lines = lines.filter(counts >= least)
        line_numbers = frequent_lines["numbers"]
        doc_offsets = np.searchsorted(
            frequent_lines["document"].to_numpy(), np.arange(len(texts) + 1)
        )
        offsets = arrays.lengths_to_offsets(line_numbers.value_lengths().to_numpy())[
            doc_offsets
        ]
        return arrays.to_list_array(line_numbers.flatten(), offsets)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(into, find_frequent_lines("text"))


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, least: int, into: str
) -> DataFrame:
    # Include the text hash in the join key so rows with null or duplicate IDs match correctly.
    row_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    shards, replica_counts = _replicate_hot_shards(index)
    probes = map_batches(
        docs.select(row_key.alias("row"), "text"),
        partial(_build_probes, copies=replica_counts),
        f"{_ROW_KEY_SCHEMA}, high long, low long, numbers array<int>, shard long, copies int",
    ).withColumn("copy", F.pmod(F.hash("row"), "copies"))
    key_col = unique_column_name("row", docs)
    matches = (
        probes.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(
            partial(_probe_shard, least=least), f"{_ROW_KEY_SCHEMA}, numbers array<int>"
        )
        .groupBy(F.col("row").alias(key_col))
        .agg(F.flatten(F.collect_set("numbers")).alias(into))
    )
    return lookup_join(
        docs.withColumn(key_col, row_key), materialize(matches), [key_col], "left"
    ).drop(key_col)


def _replicate_hot_shards(index: LineIndex) -> tuple[DataFrame, np.ndarray]:
    """Replicate hot shards to reduce skew. Return a row per `copy` and per-shard replica counts."""
    mean_probes = max(
        index.shards.agg(F.sum("probes") / index.n_shards).first()[0] or 0, 1
    )
    shards = index.shards.withColumn(
        "copies", F.ceil(F.col("probes") / (2 * mean_probes)).cast("int")
    )
    replica_counts = np.ones(index.n_shards, np.int32)
    for shard_id, count in (
        shards.filter("copies > 1").select("shard", "copies").collect()
    ):
        replica_counts[shard_id] = count
    return (
        shards.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))),
        replica_counts,
    )


def _hash_distinct_lines(texts: pa.Array) -> pa.RecordBatch:
    """Return the hash and line `numbers` of each distinct line per text, ordered by `document`."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten())).cast(
        pa.large_binary()
    )
    nonblank_indices = np.flatnonzero(arrays.byte_lengths(keys))
    digests = map(
        xxhash.xxh3_128_digest,
        keys.take(nonblank_indices).to_numpy(zero_copy_only=False),
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    doc_offsets = lines.offsets.to_numpy()
    doc_indices = arrays.offsets_to_row_indices(doc_offsets)[nonblank_indices]
    line_numbers = (nonblank_indices - doc_offsets[doc_indices]).astype(np.int32)
    order = np.lexsort((low, high, doc_indices))
    offsets = arrays.run_offsets(doc_indices[order], high[order], low[order])
    first_indices = order[offsets[:-1]]
    return pa.record_batch(
        {
            "document": doc_indices[first_indices],
            "high": high[first_indices],
            "low": low[first_indices],
            "numbers": arrays.to_list_array(line_numbers[order], offsets),
        }
    )


def _iter_line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        yield _hash_distinct_lines(batch["text"]).select(["high", "low"])


def _build_probes(
    batches: Iterator[pa.RecordBatch], copies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        lines = _hash_distinct_lines(batch["text"])
        shard_ids = lines["high"].to_numpy() % len(copies)
        yield (
            lines.set_column(0, "row", batch["row"].take(lines["document"]))
            .append_column("shard", pa.array(shard_ids))
            .append_column("copies", pa.array(copies[shard_ids]))
        )


def _get_hash_halves(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["high"].to_numpy().view(np.uint64), rows["low"].to_numpy().view(
        np.uint64
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    counts = lines["count"].to_numpy()
    table = CountTable.build(*_get_hash_halves(lines), counts)
    row = {
        "shard": lines["shard"][0].as_py(),
        "probes": int(counts.sum()),
        **table.to_row(),
    }
    return pa.Table.from_pylist([row])


def _probe_shard(probes: pa.Table, shard: pa.Table, *, least: int) -> pa.Table:
    if not len(shard) or not len(probes):
        return pa.table({})
    counts = CountTable.from_row(shard.to_pylist()[0]).probe(*_get_hash_halves(probes))
    return probes.filter(counts >= least).select(["row", "numbers"])

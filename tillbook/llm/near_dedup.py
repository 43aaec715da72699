"""Near-duplicate detection using min-max hashing, verified against the full shingle sets.

1. Compute each document's shingle set digest and signature in one pass, and deduplicate by digest.
2. Select candidates: documents that share an LSH band and have sufficiently similar signatures.
3. Group the texts of connected candidates and link them by exact Jaccard similarity.

Buckets in step 2 and clusters in step 3 may have any size; `group_links` splits the large ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays
from tillbook.llm.batches import map_batches
from tillbook.llm.group_links import BLOCK_BYTES, LinkPredicate, link_within_groups
from tillbook.llm.shingles import compute_min_max_signatures, compute_shingle_sets
from tillbook.operators.graphs import component_labels
from tillbook.operators.joins import lookup_join, semi_join
from tillbook.storage.workspace import materialize

_SKETCHES_SCHEMA = (
    "id long, bytes int, n_shingles long, set_digest binary, signature binary"
)
# About one in a million pairs at the threshold scores this many standard deviations below it.
_MAX_STD_DEVIATIONS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least `percent`.

    With the defaults, 100 permutations produce 200 signature values. The probability that a pair
    shares no band is then 1 in 50,000 at exactly 75% similarity, and 1 in 8 million at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 5

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(f"{self} needs a percent from 1 to 100 and positive sizes")

    @property
    def permutations(self) -> int:
        """Number of permutations needed to fill all bands, at two values per permutation."""
        return math.ceil(self.bands * self.band_values / 2)

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's digest and signature (one byte per value), both null if no shingles."""
        for batch in arrays.split_batches(batches, "payload"):
            hashes, offsets = compute_shingle_sets(batch["payload"], self.shingle_words)
            sizes, nonempty_offsets = np.diff(offsets), np.unique(offsets)
            values = compute_min_max_signatures(
                hashes, nonempty_offsets, self.permutations
            )
            signatures = arrays.mix64(values.astype(np.uint64)).astype(np.uint8)
            digests = [
                xxhash.xxh3_128_digest(shingles)
                for shingles in np.split(hashes, nonempty_offsets[1:-1])
            ]
            set_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "bytes": arrays.byte_lengths(batch["payload"]).astype(np.int32),
                    "n_shingles": sizes,
                    "set_digest": pa.array(digests, pa.binary()).take(set_indices),
                    "signature": pa.array(map(bytes, signatures), pa.binary()).take(
                        set_indices
                    ),
                }
            )

    def by_signature(self, signatures: pa.Array) -> LinkPredicate:
        """Return a predicate accepting pairs whose signatures are close enough to be candidates."""
        values = arrays.flatten_bytes(signatures)[0].reshape(len(signatures), -1)
        threshold, n = self.percent / 100, values.shape[1]
        min_matches = n * threshold - _MAX_STD_DEVIATIONS * math.sqrt(
            n * threshold * (1 - threshold)
        )
        return (
            lambda query, candidates: (values[candidates] == values[query]).sum(axis=1)
            >= min_matches
        )

    def by_full_sets(self, texts: pa.Array) -> LinkPredicate:
        """Return a predicate accepting pairs whose exact Jaccard similarity meets the threshold."""
        hashes, offsets = compute_shingle_sets(texts, self.shingle_words)
        shingles = pa.array(hashes).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        last_query_by_shingle = np.full(len(hashes), -1, np.int32)

        def meets_threshold(query: int, candidates: np.ndarray) -> np.ndarray:
            last_query_by_shingle[shingles[offsets[query] : offsets[query + 1]]] = query
            candidate_shingles = shingles[
                arrays.concat_ranges(offsets[candidates], sizes[candidates])
            ]
            cumulative_matches = arrays.lengths_to_offsets(
                last_query_by_shingle[candidate_shingles] == query
            )
            intersection_sizes = np.diff(
                cumulative_matches[arrays.lengths_to_offsets(sizes[candidates])]
            )
            union_sizes = sizes[query] + sizes[candidates] - intersection_sizes
            return (100 * intersection_sizes >= self.percent * union_sizes) & (
                intersection_sizes > 0
            )

        return meets_threshold


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component; that document is kept.

    Texts are compared in full, regardless of length. Null texts, texts with no words and rows with
    a null `doc_id` are never linked and are kept; a null `doc_id` gets a null component. Rows that
    share an ID are treated as one document and get the same component. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").alias("payload")
    )
    sketches = materialize(map_batches(texts, config.sketches, _SKETCHES_SCHEMA))
    distinct_sketches, duplicate_edges = _deduplicate_sketches(
        sketches.dropna(subset=["id", "set_digest"])
    )
    candidates = _find_candidate_groups(distinct_sketches, config, block_bytes)
    candidate_texts = materialize(
        lookup_join(
            semi_join(texts, candidates, ["id"]), candidates, ["id"]
        ).withColumn("bytes", F.octet_length("payload"))
    )
    verified_edges = link_within_groups(
        candidate_texts.drop("payload"),
        candidate_texts.select("id", "payload"),
        config.by_full_sets,
        block_bytes,
    )
    components = component_labels(verified_edges.union(duplicate_edges)).toDF(
        "id", "component"
    )
    component_id = F.coalesce("component", "id")
    return lookup_join(sketches, components, ["id"], "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns.

    Rows with the same non-null `doc_id` and the same `text` are deduplicated.
    """
    labels = find_near_duplicates(docs, config).filter(F.col("doc_id").isNotNull())
    duplicates = materialize(
        labels.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    deduplicated = lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    if not (repeated_ids := duplicates.filter("kept")).isEmpty():
        deduplicated = deduplicated.union(
            semi_join(docs, repeated_ids, ["doc_id"]).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-ID sketch for each shingle set, and edges to it from its duplicates."""
    distinct_sketches = materialize(
        sketches.groupBy("set_digest").agg(
            F.min("id").alias("id"),
            F.first("signature").alias("payload"),
            F.count("*").alias("copies"),
        )
    )
    canonical_ids = distinct_sketches.filter("copies > 1").select(
        "set_digest", F.col("id").alias("target")
    )
    duplicate_edges = lookup_join(sketches, canonical_ids, ["set_digest"]).select(
        F.col("id").alias("source"), "target"
    )
    return distinct_sketches.select("id", "payload"), duplicate_edges


def _find_candidate_groups(
    signatures: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each candidate's `id` and `group`, its connected component in the candidate graph."""
    band_size = config.band_values
    bands = signatures.withColumn("band", F.explode(F.lit(list(range(config.bands)))))
    buckets = bands.select(
        F.xxhash64(
            "band", F.substring("payload", F.col("band") * band_size + 1, band_size)
        ).alias("group"),
        "id",
        F.lit(2 * config.permutations).alias("bytes"),
    )
    edges = link_within_groups(buckets, signatures, config.by_signature, block_bytes)
    return materialize(component_labels(edges).toDF("id", "group"))

"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The distinct vectors are range-partitioned by label and
direction and split into cover trees of bounded size, which handles skewed labels. Spark pairs the
trees of a label whose roots are close enough to contain a match, and groups these pairs into tiles,
so each tree is shuffled once per tile. A traversal returns a count and one edge per vector,
regardless of how many pairs it finds.

Radius-based pruning works well when vectors are clustered or have a low intrinsic dimension. For
uniformly distributed high-dimensional vectors it prunes little, and the cost is quadratic in the
number of rows per label.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm import arrays
from tillbook.llm.batches import map_batches
from tillbook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_euclidean,
    find_close_node_pairs,
)
from tillbook.operators.graphs import component_labels
from tillbook.operators.joins import lookup_join
from tillbook.storage.workspace import materialize

TREE_SIZE = 1024
# Trees are hash-bucketed into strips. A tile holds the tree pairs between two strips.
_TREES_PER_STRIP = 8
_SORT_KEY_SIGN_BITS = 32
_TREE_FIELD_DTYPES = {
    "ids": "<i8",
    "copies": "<i8",
    "points": "<f8",
    "start": "<i8",
    "size": "<i8",
    "radius": "<f8",
    "children": "<i8",
}
_TREES_SCHEMA = pa.schema(
    {
        "space": pa.string(),
        "centre": pa.list_(pa.float64()),
        "radius": pa.float64(),
        "tree": pa.struct(dict.fromkeys(_TREE_FIELD_DTYPES, pa.binary())),
    }
)


class _TreeBlock(NamedTuple):
    """A cover tree, with each point's id and the number of identical vectors it represents."""

    ids: np.ndarray
    copies: np.ndarray
    tree: CoverTree


def find_embedding_duplicates(
    vectors: DataFrame, least_cosine: float = 0.93, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`,
    `embedding`, `label`). Two rows are linked if they have the same label and dimension, and a
    cosine similarity of at least `least_cosine` in double precision. The component id is the
    minimum id in the component, and that row is the one kept.

    A row has no links, and is kept, if its id, label or vector is null, or if the vector is empty,
    zero, or has a null or non-finite element. Repeated rows count as ordinary duplicates, and
    different vectors with the same id share their links. Other columns are ignored, and empty input
    returns no rows.
    """
    members, distinct = _deduplicate_vectors(vectors)
    tiles = _build_tiles(distinct, least_cosine, tree_size)
    compute_links = partial(_compute_links, least_cosine=least_cosine)
    edges = materialize(
        map_batches(tiles, compute_links, "source long, target long, links long")
    )
    # Subtract 1 to exclude each vector's match with itself.
    counts = edges.groupBy(F.col("source").alias("original")).agg(
        (F.sum("links") - 1).alias("n")
    )
    components = component_labels(edges.drop("links")).toDF("original", "component")
    component = F.coalesce("component", "original", "vec_id")
    linked = counts.join(components, "original", "left")
    return lookup_join(members, linked, ["original"], "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def find_similar_pairs(
    vectors: DataFrame, least_cosine: float = 0.93, tree_size: int = TREE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs that `find_embedding_duplicates` links, as two DataFrames.

    The first has `vec_a`, `vec_b` and `cosine` for pairs of distinct vectors, each identified by
    its minimum id. The second maps every `vec_id` to that id as `original`, or to null if the row
    cannot be linked.
    """
    members, distinct = _deduplicate_vectors(vectors)
    tiles = _build_tiles(distinct, least_cosine, tree_size)
    compute_pairs = partial(_compute_similar_pairs, least_cosine=least_cosine)
    return (
        map_batches(tiles, compute_pairs, "vec_a long, vec_b long, cosine double"),
        members,
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_finite = F.forall(
        "embedding", lambda x: (F.abs(x) < float("inf")).eqNullSafe(True)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    space = F.concat(F.size("embedding"), F.lit(":"), F.col("label").cast("string"))
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, space).alias("space"),
        "embedding",
    )
    distinct = materialize(
        rows.where(F.col("space").isNotNull())
        .groupBy("space", "embedding")
        .agg(F.min("vec_id").alias("original"), F.count("*").alias("copies"))
    )
    canonical_id = F.when(F.col("space").isNotNull(), F.coalesce("original", "vec_id"))
    members = lookup_join(
        rows, distinct.where("copies > 1"), ["space", "embedding"], "left"
    )
    return members.select("vec_id", canonical_id.alias("original")), distinct


def _build_tiles(distinct: DataFrame, least_cosine: float, tree_size: int) -> DataFrame:
    """Return each `tree`, its `number` and the `partners` to compare it with, grouped by `tile`."""
    if not -1 < least_cosine < 1:
        raise ValueError("least_cosine must lie between -1 and 1")
    signs = F.transform(
        F.slice("embedding", 1, _SORT_KEY_SIGN_BITS), lambda x: (x > 0).cast("long")
    )
    sort_keys = ["space", "orthant", "original"]
    trees = materialize(
        distinct.withColumn(
            "orthant",
            F.aggregate(signs, F.lit(0).cast("long"), lambda acc, bit: 2 * acc + bit),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .transform(
            map_batches,
            partial(_build_trees, tree_size=tree_size),
            from_arrow_schema(_TREES_SCHEMA),
        )
        .withColumn("number", F.monotonically_increasing_id())
    )
    pairs = _find_candidate_tree_pairs(
        trees.drop("tree"), float(cosine_to_euclidean(least_cosine))
    )
    endpoints = F.stack(F.lit(2), "number", "other", "other", F.lit(None)).alias(
        "number", "partner"
    )
    assignments = pairs.select("tile", endpoints)
    tile_trees = assignments.groupBy("tile", "number").agg(
        F.collect_list("partner").alias("partners")
    )
    tiles = lookup_join(
        trees.select("number", "tree"), materialize(tile_trees), ["number"]
    )
    return tiles.repartition("tile").sortWithinPartitions("tile")


def _find_candidate_tree_pairs(roots: DataFrame, max_distance: float) -> DataFrame:
    strip_counts = roots.groupBy("space").agg(
        F.ceil(F.count("*") / _TREES_PER_STRIP).alias("strips")
    )
    strip = F.pmod(F.xxhash64("number"), "strips")
    roots = lookup_join(roots, strip_counts, ["space"]).withColumn("strip", strip)
    replicated_roots = roots.select(
        "space",
        "strips",
        F.struct("number", "centre", "radius", "strip").alias("other"),
    ).withColumn("strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
    squared_diffs = F.zip_with("centre", "other.centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        roots.join(replicated_roots, ["space", "strip"])
        .where(F.col("number") <= F.col("other.number"))
        .where(
            distance
            <= F.col("radius")
            + F.col("other.radius")
            + (max_distance + DISTANCE_TOLERANCE)
        )
        .withColumn("tile", F.concat_ws(":", "strip", "other.strip", "space"))
        .select("tile", "number", F.col("other.number").alias("other"))
    )


def _build_trees(
    batches: Iterator[pa.RecordBatch], tree_size: int
) -> Iterator[pa.RecordBatch]:
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = arrays.key_offsets(rows["space"]).tolist()
        tree_offsets = [
            offset
            for start, stop in pairwise(bounds)
            for offset in range(start, stop, tree_size)
        ]
        yield from (
            _build_tree_row(rows[start:stop]) for start, stop in pairwise(tree_offsets)
        )
        remainder = rows[tree_offsets[-1] :]
    if remainder is not None:
        yield _build_tree_row(remainder)


def _build_tree_row(rows: pa.RecordBatch) -> pa.RecordBatch:
    points = (
        rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    tree, order = CoverTree.build(
        points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    ids = rows["original"].to_numpy()[order]
    copies = rows["copies"].to_numpy()[order]
    fields = {"ids": ids, "copies": copies, **vars(tree)}
    row = {
        "space": rows["space"][0].as_py(),
        "centre": tree.points[0].tolist(),
        "radius": float(tree.radius[0]),
        "tree": {
            name: fields[name].astype(dtype).tobytes()
            for name, dtype in _TREE_FIELD_DTYPES.items()
        },
    }
    return pa.RecordBatch.from_pylist([row], _TREES_SCHEMA)


def _iter_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_TreeBlock, _TreeBlock, bool]]:
    def deserialize_block(serialized: pa.StructScalar) -> _TreeBlock:
        fields = {
            name: np.frombuffer(serialized[name].as_py(), dtype)
            for name, dtype in _TREE_FIELD_DTYPES.items()
        }
        ids, copies, points = (fields.pop(name) for name in ("ids", "copies", "points"))
        return _TreeBlock(
            ids, copies, CoverTree(points.reshape(len(ids), -1), **fields)
        )

    for batch in arrays.rebatch_by_key(batches, "tile"):
        for start, stop in pairwise(arrays.key_offsets(batch["tile"])):
            tile = batch[start:stop]
            blocks = dict(
                zip(tile["number"].to_pylist(), map(deserialize_block, tile["tree"]))
            )
            for tree_id, partners in zip(blocks, tile["partners"].to_pylist()):
                yield from (
                    (blocks[tree_id], blocks[other_id], other_id == tree_id)
                    for other_id in partners
                )


def _compute_links(
    batches: Iterator[pa.RecordBatch], least_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each tree pair, yield each matched point's link count and an edge to its component root."""
    for left, right, same_tree in _iter_block_pairs(batches):
        ids = left.ids if same_tree else np.concatenate([left.ids, right.ids])
        right_offset = len(ids) - len(right.ids)
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left_nodes, right_nodes in find_close_node_pairs(
            left.tree, right.tree, least_cosine
        ):
            _union_sets(
                roots,
                left.tree.start[left_nodes],
                right_offset + right.tree.start[right_nodes],
            )
            sides = [
                (left.tree, left_nodes, 0, _count_node_vectors(right, right_nodes))
            ]
            if not same_tree:
                sides.append(
                    (
                        right.tree,
                        right_nodes,
                        right_offset,
                        _count_node_vectors(left, left_nodes),
                    )
                )
            for tree, nodes, offset, weights in sides:
                match_counts = np.bincount(nodes, weights).astype(np.int64)
                nodes = np.flatnonzero(match_counts)
                points = offset + tree.covered(nodes)
                sizes = tree.size[nodes]
                np.add.at(link_counts, points, np.repeat(match_counts[nodes], sizes))
                _union_sets(roots, points, offset + np.repeat(tree.start[nodes], sizes))
        yield pa.record_batch(
            {"source": ids, "target": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _count_node_vectors(block: _TreeBlock, nodes: np.ndarray) -> np.ndarray:
    """Return the number of vectors under each node, including exact duplicates."""
    prefix_sums = arrays.lengths_to_offsets(block.copies)
    tree = block.tree
    return (prefix_sums[tree.start + tree.size] - prefix_sums[tree.start])[nodes]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so that `roots` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _compute_similar_pairs(
    batches: Iterator[pa.RecordBatch], least_cosine: float
) -> Iterator[pa.RecordBatch]:
    for left, right, same_tree in _iter_block_pairs(batches):
        for left_nodes, right_nodes in find_close_node_pairs(
            left.tree, right.tree, least_cosine
        ):
            order = np.argsort(left_nodes)
            for group in np.split(order, arrays.run_offsets(left_nodes[order])[1:])[
                :-1
            ]:
                rows = left.tree.covered(left_nodes[group[:1]])
                columns = right.tree.covered(right_nodes[group])
                cosines = left.tree.points[rows] @ right.tree.points[columns].T
                a, b = np.broadcast_arrays(left.ids[rows, None], right.ids[columns])
                pair_mask = a < b if same_tree else a != b
                pair_ids = {
                    "vec_a": np.minimum(a, b)[pair_mask],
                    "vec_b": np.maximum(a, b)[pair_mask],
                }
                yield pa.record_batch({**pair_ids, "cosine": cosines[pair_mask]})

"""Find connected members within groups of any size, without materializing all pairs.

Each task processes a bounded tile of a group and emits one edge for each member it can connect. A
small group fits in one tile. A large group is hash-partitioned into blocks, and one member, the
anchor, is replicated to every block; a group of duplicates is thus connected at linear cost. The
remaining unmatched members are then compared against every block, so every pair is either compared
or known to be connected.

The anchor is the minimum id. If that leaves many members unmatched, and another member (a hub) is
linked to most of its own block, the anchor pass is first repeated with the hub as the anchor.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import arrays
from tillbook.llm.batches import map_batches
from tillbook.operators.joins import lookup_join
from tillbook.storage.workspace import materialize

# Takes a row index and candidate indices in a batch; returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

BLOCK_BYTES = 4 << 20
# Also limits the number of members per block, since comparisons can be quadratic.
_MIN_MEMBER_BYTES = 4 << 10


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Callable[[pa.Array], LinkPredicate],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connectivity as all within-group links.

    `members` has `group`, `id` and the payload size in `bytes`; `payloads` has `id` and a string
    or binary `payload`. Both are read more than once. `comparison` builds a `LinkPredicate` from a
    batch of payloads.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.min("id").alias("anchor"),
        _required_block_count(block_bytes).alias("blocks"),
    )
    # Materialize so that the number of multi-member groups is known before the join.
    multi_member_groups = materialize(groups.filter("members > 1"))
    candidates = materialize(lookup_join(members, multi_member_groups, ["group"]))
    compute_edges = partial(
        _compute_spanning_edges, payloads=payloads, comparison=comparison
    )
    edges = compute_edges(_blocks_with_anchor(candidates))
    multi_block = candidates.filter("blocks > 1")
    if (
        multi_block.isEmpty()
        or (
            unmatched := _find_unmatched_members(multi_block, edges, block_bytes)
        ).isEmpty()
    ):
        return edges.select("source", "target")
    multi_batch = unmatched.filter("batches > 1")
    if (
        not multi_batch.isEmpty()
        and not (hubs := _find_hubs(multi_batch, edges)).isEmpty()
    ):
        multi_block = lookup_join(multi_block, hubs, ["group"], "left").withColumn(
            "anchor", F.coalesce("hub", "anchor")
        )
        edges = edges.union(
            compute_edges(_blocks_with_anchor(multi_block.filter("anchor = hub")))
        )
        unmatched = _find_unmatched_members(multi_block, edges, block_bytes)
    return edges.union(
        compute_edges(_pair_unmatched_with_blocks(unmatched, multi_block))
    ).select("source", "target")


def _blocks_with_anchor(members: DataFrame) -> DataFrame:
    is_anchor = F.col("id") == F.col("anchor")
    blocks = F.when(is_anchor, _all_buckets("blocks")).otherwise(
        F.array(_hash_bucket("blocks"))
    )
    return members.withColumn("block", F.explode(blocks)).withColumn("batch", F.lit(0))


def _find_unmatched_members(
    members: DataFrame, edges: DataFrame, block_bytes: int
) -> DataFrame:
    """Return members not yet connected to their anchor, with the number of `batches` they need."""
    connected = edges.select("group", "source", "target").toDF("group", "id", "anchor")
    unmatched = lookup_join(
        members.filter("id <> anchor"), connected, connected.columns, "left_anti"
    )
    batch_counts = unmatched.groupBy("group").agg(
        _required_block_count(block_bytes).alias("batches")
    )
    return materialize(lookup_join(unmatched, batch_counts, ["group"]))


def _find_hubs(members: DataFrame, edges: DataFrame) -> DataFrame:
    groups = members.select("group", "anchor", "members", "blocks").distinct()
    return materialize(
        lookup_join(edges.groupBy("group", "via").count(), groups, ["group"])
        .filter("via <> anchor AND 2 * count * blocks > members")
        .groupBy("group")
        .agg(F.max_by("via", F.struct("count", "via")).alias("hub"))
    )


def _pair_unmatched_with_blocks(unmatched: DataFrame, members: DataFrame) -> DataFrame:
    batch_counts = materialize(unmatched.select("group", "batches").distinct())
    member_blocks = lookup_join(members, batch_counts, ["group"]).withColumn(
        "block", _hash_bucket("blocks")
    )
    unmatched_batches = unmatched.withColumn("batch", _hash_bucket("batches"))
    return member_blocks.withColumn(
        "batch", F.explode(_all_buckets("batches"))
    ).unionByName(
        unmatched_batches.withColumn("block", F.explode(_all_buckets("blocks")))
    )


def _required_block_count(block_bytes: int) -> Column:
    return F.ceil(F.sum(F.greatest("bytes", F.lit(_MIN_MEMBER_BYTES))) / block_bytes)


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), count_col)


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _compute_spanning_edges(
    tiles: DataFrame, payloads: DataFrame, comparison: Callable
) -> DataFrame:
    """Return edges from each `source` to its component root within a tile, `target`.

    The root is the anchor when it is reachable. `via` is a member directly linked to `source`.
    """
    tile_key = F.concat_ws(":", "group", "block", "batch").alias("tile")
    tiles = tiles.select(
        tile_key, "group", "id", (F.col("id") != F.col("anchor")).alias("later")
    )
    rows = lookup_join(payloads, tiles, ["id"]).repartition("tile")
    return materialize(
        map_batches(
            rows.sortWithinPartitions("tile", "later", "id"),
            partial(_compute_tile_edges, comparison=comparison),
            "group long, source long, target long, via long",
        )
    )


def _compute_tile_edges(
    batches: Iterator[pa.RecordBatch], comparison: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_key(
        arrays.split_batches(batches, "payload"), "tile"
    ):
        is_linked = comparison(batch["payload"])
        ids = batch["id"].to_numpy()
        target_ids, parent_ids = ids.copy(), ids.copy()
        for start, stop in pairwise(arrays.key_offsets(batch["tile"]).tolist()):
            for root, parent, neighbours in _traverse_components(
                np.arange(start, stop), is_linked
            ):
                target_ids[neighbours], parent_ids[neighbours] = ids[root], ids[parent]
        edges = {
            "group": batch["group"],
            "source": ids,
            "target": target_ids,
            "via": parent_ids,
        }
        yield pa.record_batch(edges).filter(ids != target_ids)


def _traverse_components(
    unvisited: np.ndarray, is_linked: LinkPredicate
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Traverse each component, yielding (root, parent, neighbours) and skipping visited rows."""
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            link_mask = is_linked(parent := frontier.pop(), unvisited)
            neighbours = unvisited[link_mask]
            unvisited = unvisited[~link_mask]
            frontier.extend(neighbours.tolist())
            yield root, parent, neighbours

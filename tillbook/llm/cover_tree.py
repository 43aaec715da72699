"""Cover trees over unit vectors (Beygelzimer et al., 2006), with dual-tree range search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillbook.llm import arrays

# Distances derived from dot products have errors up to about 1e-8, so pad bounds by this tolerance.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_euclidean(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """Node `i` covers `points[start[i] : start[i] + size[i]]`, within `radius[i]` of the first.

    Its children are the nodes in `range(children[i], children[i + 1])`. Node 0 is the root, and
    each leaf holds a single point.
    """

    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from at least one point. Return it with the permutation applied to `points`.

        Radii halve at each level. Siblings are further apart than their level's radius, and
        a node shares its centre with its first child.
        """
        order = np.arange(len(points))
        nodes = [(0, len(points))]
        radii = []
        children = [1]
        for start, size in nodes:
            radius = 0.0
            if size > 1:
                indices = order[start : start + size]
                radius, centres = _assign_child_centres(points[indices])
                indices[:] = indices[np.argsort(centres, kind="stable")]
                offsets = arrays.run_offsets(np.sort(centres))
                nodes.extend(
                    zip((start + offsets[:-1]).tolist(), np.diff(offsets).tolist())
                )
            radii.append(radius)
            children.append(len(nodes))
        return (
            cls(points[order], *np.array(nodes).T, np.array(radii), np.array(children)),
            order,
        )

    def covered(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated indices of the points covered by each node."""
        return arrays.concat_ranges(self.start[nodes], self.size[nodes])


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, least_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs covering exactly the point pairs with cosine >= `least_cosine`, each once.

    A (left, right) pair is pruned if its covering radii rule out any match, and accepted if they
    guarantee that all points match. Otherwise the node with the larger radius is expanded into its
    children. Two leaves are compared by cosine similarity alone.
    """
    trees = (left, right)
    max_distance = cosine_to_euclidean(least_cosine)

    def classify_pairs(
        left_nodes: np.ndarray, right_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = (
            left.points[left.start[left_nodes]]
            @ right.points[right.start[right_nodes]].T
        )
        radius_sums = (
            left.radius[left_nodes, None]
            + right.radius[right_nodes]
            + DISTANCE_TOLERANCE
        )
        rows, columns = np.nonzero(2 - 2 * cosines <= (max_distance + radius_sums) ** 2)
        pairs = np.stack([left_nodes[rows], right_nodes[columns]])
        cosines = cosines[rows, columns]
        is_leaf_pair = (left.size[pairs[0]] == 1) & (right.size[pairs[1]] == 1)
        all_close = (
            cosine_to_euclidean(cosines) + radius_sums[rows, columns] <= max_distance
        )
        is_close = np.where(is_leaf_pair, cosines >= least_cosine, all_close)
        return pairs[:, is_close], pairs[:, ~is_close & ~is_leaf_pair]

    def expand_pairs(pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        radii = [
            np.where(tree.size[nodes] > 1, tree.radius[nodes], -1)
            for tree, nodes in zip(trees, pairs)
        ]
        side_to_expand = radii[1] > radii[0]
        for side, tree in enumerate(trees):
            side_pairs = pairs[:, side_to_expand == side]
            side_pairs = side_pairs[:, np.argsort(side_pairs[side])]
            for group in np.split(
                side_pairs, arrays.run_offsets(side_pairs[side])[1:], axis=1
            )[:-1]:
                node, candidates = group[side, 0], group[1 - side]
                children = np.arange(tree.children[node], tree.children[node + 1])
                yield (candidates, children) if side else (children, candidates)

    root = np.zeros(1, np.int64)
    blocks = [(root, root)]
    while blocks:
        close_pairs, pending_pairs = (
            np.hstack(parts)
            for parts in zip(*(classify_pairs(*block) for block in blocks))
        )
        yield close_pairs[0], close_pairs[1]
        blocks = list(expand_pairs(pending_pairs))


def _assign_child_centres(points: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the covering radius around the first point and each point's next-level centre."""
    distances = cosine_to_euclidean(points @ points[0])
    if (radius := float(distances.max())) < DISTANCE_TOLERANCE:
        return radius, np.arange(len(points))
    level_radius = 2.0 ** (np.ceil(np.log2(radius)) - 1)
    centres = np.where(distances <= level_radius, 0, -1)
    for index in np.flatnonzero(centres < 0).tolist():
        if centres[index] < 0:
            remaining = centres[index:]
            remaining[
                (remaining < 0)
                & (cosine_to_euclidean(points[index:] @ points[index]) <= level_radius)
            ] = index
    return radius, centres

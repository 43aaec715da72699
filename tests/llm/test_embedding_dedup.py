"""Tests that cover tree search returns exactly the same pairs as brute-force comparison."""

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_matches_duckdb,
    reference_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm import duckdb_sql, jobs
from tillbook.llm.cover_tree import (
    CoverTree,
    cosine_to_euclidean,
    find_close_node_pairs,
)
from tillbook.llm.embedding_dedup import find_embedding_duplicates, find_similar_pairs

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(n_vectors, dimensions, seed):
    """Generate unit vectors around a few centres, at distances from zero to past the threshold."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(5, dimensions))[
        rng.integers(0, 5, n_vectors)
    ]
    noise_scale = rng.choice([0, 1e-9, 0.01, 0.25, 0.4, 2], (n_vectors, 1))
    points = centres + noise_scale * rng.normal(size=centres.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, order = CoverTree.build(generate_clustered_vectors(400, 3, 1))
    assert sorted(order) == list(range(400))
    for node in np.flatnonzero(tree.radius > 1e-6):
        children = np.arange(tree.children[node], tree.children[node + 1])
        covered = tree.covered(np.array([node]))
        level_radius = 2 ** (np.ceil(np.log2(tree.radius[node])) - 1)
        centres = tree.points[tree.start[children]]
        assert tree.covered(children).tolist() == covered.tolist()
        assert cosine_to_euclidean(
            tree.points[covered] @ centres[0]
        ).max() == pytest.approx(tree.radius[node])
        assert tree.radius[children].max() <= level_radius + 1e-7
        assert (
            cosine_to_euclidean(centres @ centres.T)[
                np.triu_indices(len(centres), 1)
            ].min()
            > level_radius - 1e-7
        )


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
@pytest.mark.parametrize("least_cosine", [-0.5, 0.93, 0.9999])
def test_traversal_returns_each_close_pair_once(dimensions, least_cosine):
    left, right = (
        CoverTree.build(generate_clustered_vectors(n, dimensions, n))[0]
        for n in (150, 200)
    )
    pair_counts = np.zeros((150, 200), int)
    n_node_pairs = 0
    for left_nodes, right_nodes in find_close_node_pairs(left, right, least_cosine):
        for a, b in zip(left_nodes[:, None], right_nodes[:, None]):
            pair_counts[np.ix_(left.covered(a), right.covered(b))] += 1
            n_node_pairs += 1
    assert np.array_equal(pair_counts, left.points @ right.points.T >= least_cosine)
    assert n_node_pairs < pair_counts.sum()


def test_embedding_groups_job_matches_duckdb(spark, medium_dir):
    assert_matches_duckdb(
        jobs.embedding_groups(spark, medium_dir),
        medium_dir,
        duckdb_sql.EMBEDDING_GROUPS,
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("dimensions", [3, 32])
def test_finds_all_pairs_when_skewed_label_spans_multiple_trees(spark, dimensions):
    points = generate_clustered_vectors(500, dimensions, 2)
    labels = np.minimum(np.arange(500) % 4, 1)
    adjacency = (
        (points @ points.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    edges = np.argwhere(np.triu(adjacency)).tolist()
    component_ids = reference_components(range(500), edges)
    vectors_df = table(
        spark, VECTORS_SCHEMA, zip(range(500), points.tolist(), labels.tolist())
    )
    assert_rows_equal(
        find_embedding_duplicates(vectors_df, tree_size=20),
        [
            (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
            for n in range(500)
        ],
    )
    pairs_df, members_df = find_similar_pairs(vectors_df, tree_size=20)
    canonical_ids = dict(members_df.collect())
    expected = [
        (a, b, float(points[a] @ points[b]))
        for a, b in edges
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_rows_equal(pairs_df, expected)


@pytest.mark.usefixtures("either_plan")
def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(None, [1.0, 0.0], 1)]
    duplicates = [
        (3, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        (4, [1.0, -0.0], 1),
        *[(5, [1.0, 0.0], 1)] * 2,
    ]
    vectors_df = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, singletons + duplicates),
        "space",
        "original",
        "kept",
    )
    assert_rows_equal(
        find_embedding_duplicates(vectors_df),
        [(n, 0, n, True) for n, *_ in singletons]
        + [(n, 4, 2, n == 2) for n, *_ in duplicates],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, VECTORS_SCHEMA, [])).isEmpty()

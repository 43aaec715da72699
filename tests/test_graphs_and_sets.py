"""Tests that compare the iterative jobs with brute-force Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    customer,
    make_feed,
    item,
    order,
    run_sql,
    read_table_rows,
    write_tables,
)
from tillbook.operators.duckdb_sql import SALES_CTES
from tillbook.operators.itemsets import TILE_SIDE, find_frequent_pairs, count_sku_pairs
from tillbook.reports.baskets import frequent_sku_sets, sku_copurchase_rank
from tillbook.reports.identities import customer_identity_clusters


def read_baskets(data_dir):
    query = f"""
        WITH {SALES_CTES} SELECT list(DISTINCT sku) FROM sales JOIN first_paid_lines USING (order_id)
        WHERE sku IS NOT NULL GROUP BY order_id"""
    return [sorted(skus) for (skus,) in run_sql(data_dir, query)[1]]


def write_basket_tables(folder, baskets):
    orders = [
        order(f"o{n}", *[item(1, 1, sku) for sku in skus])
        for n, skus in enumerate(baskets)
    ]
    return write_tables(
        folder, order_feed=make_feed(*orders), customers=[customer("c1")]
    )


def reference_frequent_itemsets(baskets):
    min_support = max(5, math.ceil(len(baskets) / 1000))
    itemset_counts = {}

    def extend_itemset(prefix, matching_baskets):
        candidates = Counter(
            sku
            for skus in matching_baskets
            for sku in skus
            if not prefix or sku > prefix[-1]
        )
        for sku, count in candidates.items():
            if count >= min_support:
                itemset_counts[(*prefix, sku)] = count
                extend_itemset(
                    (*prefix, sku), [skus for skus in matching_baskets if sku in skus]
                )

    extend_itemset((), baskets)
    non_maximal = {
        subset
        for skus in itemset_counts
        for subset in combinations(skus, len(skus) - 1)
    }
    return [
        (
            "|".join(skus),
            len(skus),
            count,
            count / len(baskets),
            skus not in non_maximal,
        )
        for skus, count in itemset_counts.items()
        if len(skus) > 1
    ]


def assert_is_page_rank(ranks_df, baskets):
    sku_index = {
        sku: n
        for n, sku in enumerate(sorted({sku for skus in baskets for sku in skus}))
    }
    weights = np.zeros((len(sku_index), len(sku_index)))
    for skus in baskets:
        weights[np.ix_(*[[sku_index[sku] for sku in skus]] * 2)] += 1
    np.fill_diagonal(weights, 0)
    out_weight = weights.sum(axis=1, keepdims=True)
    transition = np.where(
        out_weight > 0, weights / np.maximum(out_weight, 1), 1 / len(sku_index)
    )
    teleport = np.full(len(sku_index), 0.15 / len(sku_index))
    expected_scores = np.linalg.solve(
        np.eye(len(sku_index)) - 0.85 * transition.T, teleport
    )
    skus, degrees, scores = zip(*sorted(ranks_df.collect()))
    assert list(skus) == list(sku_index)
    assert list(degrees) == list((weights > 0).sum(axis=1))
    assert scores == pytest.approx(expected_scores, rel=0.001)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


def reference_clusters(rows):
    def normalize(text):
        return (text or "").strip(" ").lower()

    adjacency = defaultdict(set)
    for row in rows:
        if (customer_id := row["customer_id"]) is not None:
            adjacency[customer_id].add(customer_id)
            for fields in (["email"], ["first_name", "last_name", "city"]):
                if all(match_key := tuple(normalize(row[name]) for name in fields)):
                    adjacency[customer_id].add(match_key)
                    adjacency[match_key].add(customer_id)
    clusters, visited = [], set()
    for start in adjacency:
        component, stack = [], [start]
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                component.append(node)
                stack.extend(adjacency[node])
        customer_ids = [node for node in component if isinstance(node, str)]
        clusters += [
            (customer_id, min(customer_ids), len(customer_ids))
            for customer_id in customer_ids
        ]
    return clusters


def test_pairs_are_counted_once_when_baskets_exceed_tile_size(spark):
    sizes = [1, 2, TILE_SIDE, TILE_SIDE + 1, 2 * TILE_SIDE, 3 * TILE_SIDE + 5]
    rng = random.Random(1)
    all_skus = [f"s{n}" for n in range(4 * TILE_SIDE)]
    baskets = [sorted(rng.sample(all_skus, size)) for size in sizes]
    expected = Counter(pair for skus in baskets for pair in combinations(skus, 2))
    baskets_df = spark.createDataFrame(
        enumerate(baskets), "order_id int, skus array<string>"
    )
    assert_rows_equal(
        count_sku_pairs(baskets_df),
        [(*pair, count) for pair, count in expected.items()],
    )
    sku_counts = Counter(sku for skus in baskets for sku in skus)
    assert_rows_equal(
        find_frequent_pairs(baskets_df, least_baskets=3),
        [
            (a, b, count, sku_counts[a], sku_counts[b])
            for (a, b), count in expected.items()
            if count >= 3
        ],
    )


def test_frequent_itemsets_match_reference_on_typical_data(spark, medium_dir):
    assert_rows_equal(
        frequent_sku_sets(spark, medium_dir),
        reference_frequent_itemsets(read_baskets(medium_dir)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_frequent_itemsets_match_reference_on_dirty_data(spark, dirty_dir):
    assert_rows_equal(
        frequent_sku_sets(spark, dirty_dir),
        reference_frequent_itemsets(read_baskets(dirty_dir)),
    )


def test_frequent_itemsets_have_no_size_limit(spark, tmp_path):
    baskets = [list("abcdef")] * 5 + [list("abx")] * 4 + [list("ax")]
    expected = reference_frequent_itemsets(baskets)
    assert {row[0] for row in expected if row[-1]} == {"a|b|c|d|e|f", "a|x"}
    assert_rows_equal(
        frequent_sku_sets(spark, write_basket_tables(tmp_path, baskets)), expected
    )


def test_itemsets_and_page_rank_handle_large_basket_of_frequent_skus(spark, tmp_path):
    all_skus = [f"s{n:03}" for n in range(1000)]
    baskets = [
        all_skus,
        *[all_skus[:3]] * 4,
        *[[sku] for sku in all_skus[3:] for _ in range(4)],
    ]
    data_dir = write_basket_tables(tmp_path, baskets)
    itemsets_df = frequent_sku_sets(spark, data_dir).select("skus")
    assert_rows_equal(
        itemsets_df,
        [("|".join(skus),) for n in (2, 3) for skus in combinations(all_skus[:3], n)],
    )
    assert_is_page_rank(sku_copurchase_rank(spark, data_dir), baskets)


def test_page_rank_matches_reference_on_typical_data(spark, small_dir):
    assert_is_page_rank(sku_copurchase_rank(spark, small_dir), read_baskets(small_dir))


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_handles_star_chain_and_isolated_nodes(spark, tmp_path):
    star = [["hub", f"leaf{n}"] for n in range(30)]
    chain = [[f"link{n}", f"link{n + 1}"] for n in range(8)]
    baskets = [*star, *chain, *[["x", "y"]] * 50, ["alone"], [""]]
    assert_is_page_rank(
        sku_copurchase_rank(spark, write_basket_tables(tmp_path, baskets)), baskets
    )


def test_page_rank_is_uniform_without_edges(spark, tmp_path):
    ranks_df = sku_copurchase_rank(
        spark, write_basket_tables(tmp_path, [["a", "a"], ["b", None]])
    )
    assert_rows_equal(ranks_df, [("a", 0, 0.5), ("b", 0, 0.5)])


@pytest.mark.parametrize("folder", ["dirty_dir", "medium_dir"])
def test_identity_clusters_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = reference_clusters(read_table_rows(data_dir, "customers"))
    assert_rows_equal(customer_identity_clusters(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_identity_clusters_handle_long_chain_and_shared_email(spark, tmp_path):
    chain = [
        customer(f"a{n:03}", email=f"{n + offset}@shop.example")
        for n in range(400)
        for offset in (0, 1)
    ]
    shared_email = [customer(f"b{n:03}", email="none@shop.example") for n in range(800)]
    clusters_df = customer_identity_clusters(
        spark, write_tables(tmp_path, customers=chain + shared_email)
    )
    assert_rows_equal(
        clusters_df.groupBy("cluster_id", "cluster_size").count(),
        [("a000", 400, 400), ("b000", 800, 800)],
    )

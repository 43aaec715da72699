"""Tests that neither the driver nor any single task holds a large share of the data in memory."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    assert_rows_equal,
    customer,
    make_feed,
    item,
    order,
    refund,
    session_settings,
    write_tables,
)
from tillbook.catalog import discover_jobs
from tillbook.models.recommendations import Recommender
from tillbook.operators import itemsets
from tillbook.operators.joins import hash_lookup_join, lookup_join
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.sources.sales import read_sales
from tillbook.storage import workspace
from tillbook.storage.workspace import materialize


@pytest.fixture
def small_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(rows):
        rows.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("small_broadcasts")
def test_exploded_facts_are_not_broadcast(spark, plan_of):
    seed_df = materialize(spark.range(50, numPartitions=1))
    facts_df = seed_df.select(
        F.explode(F.sequence("id", F.col("id") + 999)).alias("id")
    )
    joined_df = lookup_join(facts_df, spark.range(100_000), ["id"])
    assert "Broadcast" not in plan_of(joined_df)
    assert joined_df.count() == 50_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_table_small_only_on_disk_is_not_broadcast(spark, plan_of, how):
    lookup_df = materialize(spark.range(1_000_000))
    assert "Broadcast" not in plan_of(
        lookup_join(spark.range(10**8), lookup_df, ["id"], how)
    )


def test_lookup_table_small_in_memory_is_broadcast(spark, plan_of):
    lookup_df = materialize(spark.range(100_000).withColumn("value", F.xxhash64("id")))
    assert "Broadcast" in plan_of(lookup_join(spark.range(10**8), lookup_df, ["id"]))


def test_recommender_does_not_broadcast_tables_that_scale_with_customers(
    spark, plan_of
):
    baskets_df = spark.range(20).selectExpr(
        "string(id) AS customer_id", "array(string(id % 3), string(id % 4 + 3)) AS skus"
    )
    large_rankings_df = spark.range(10**8).selectExpr(
        "string(id % 7) AS taste",
        "string(id) AS sku",
        "double(-id) AS score",
        "id AS rank",
    )
    plan = plan_of(
        replace(Recommender.fit(baskets_df), rankings=large_rankings_df).recommend(10)
    )
    assert set(re.findall(r"BroadcastHashJoin \[(?:cast\()?(\w+)", plan)) == {"rank"}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_hash_lookup_join_matches_builtin_join(spark, how):
    facts_df = spark.range(5_000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS key", "id"
    )
    lookup_df = spark.range(600).selectExpr("nullif(id % 300, 5) AS key", "id AS found")
    joined_df = hash_lookup_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", how).collect())


def test_hash_lookup_join_falls_back_to_sort_merge_for_large_tables(spark, plan_of):
    assert "SortMergeJoin" in plan_of(
        hash_lookup_join(spark.range(10**13), spark.range(10**12), ["id"])
    )


def test_finding_chunk_boundaries_avoids_full_sort(spark, plan_of):
    df = spark.range(100).selectExpr("string(id % 9) AS key", "id")
    plan = plan_of(with_running_totals_and_lags(df, ["key"], ["id"], previous=["id"]))
    sort_subplan = plan.rpartition("Sort [_chunk")[2]
    assert re.search(r"LeftSemi.*Filter [^\n]*_last", sort_subplan, re.DOTALL)


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_and_lags_carry_across_chunks_despite_hash_collisions(spark):
    # Spark's hash functions skip nulls, so (1, null) and (null, 1) collide.
    df = spark.range(300).selectExpr(
        "nullif(id % 2, 0) AS a", "nullif(1 - id % 2, 0) AS b", "id"
    )
    window = Window.partitionBy("a", "b").orderBy("id")
    expected_df = df.select("id", F.sum("id").over(window), F.lag("id").over(window))
    actual_df = with_running_totals_and_lags(
        df, ["a", "b"], ["id"], {"so_far": "id"}, ["id"]
    )
    assert_rows_equal(
        actual_df.select("id", "so_far", "previous_id"), expected_df.collect()
    )


@pytest.fixture
def guest_dir(tmp_path):
    """Create a skewed input directory in which all orders belong to one customer."""
    orders = [order(f"o{n}", item(1, 2, "a"), item(2, 3, "b")) for n in range(8)]
    return write_tables(
        tmp_path, order_feed=make_feed(*orders), customers=[customer("c1")]
    )


@pytest.mark.usefixtures("as_if_large")
def test_orders_are_repartitioned_before_deduplication(spark, guest_dir, plan_of):
    sort_subplan = plan_of(read_sales(spark, guest_dir)).rpartition("Sort [order_id")[2]
    assert re.match(
        r".*\n.*Exchange hashpartitioning\(batch_date\S+ order_pos", sort_subplan
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "resubmitted_orders",
        "refund_risk_model",
        "revenue_price_volume_bridge",
        "sku_price_elasticity",
        "sku_net_revenue",
        "frequent_sku_sets",
        "sku_copurchase_rank",
        "sku_pair_affinity",
        "customer_segments",
        "line_disposition",
        "duplicate_order_inflation",
        "refund_reconciliation",
        "enriched_order_lines",
        "late_refund_restatement",
        "late_refund_summary_restatement",
    ],
)
def test_customer_joins_use_shuffled_hash_join(
    spark, guest_dir, plan_of, monkeypatch, name
):
    plans, original_store = [], workspace._stored_in
    monkeypatch.setattr(
        workspace,
        "_stored_in",
        lambda path, rows: plans.append(plan_of(rows)) or original_store(path, rows),
    )
    plans.append(plan_of(discover_jobs()[name](spark, guest_dir)))
    assert set(re.findall(r"(\w+Join) \[customer_id", "".join(plans))) == {
        "ShuffledHashJoin"
    }


@pytest.fixture
def stored_plans(plan_of, monkeypatch):
    """Capture the query plan of every intermediate table materialized during the test."""
    plans, original_store = [], workspace._stored_in
    monkeypatch.setattr(
        workspace,
        "_stored_in",
        lambda path, rows: plans.append(plan_of(rows)) or original_store(path, rows),
    )
    return plans


@pytest.mark.usefixtures("as_if_large")
def test_refund_risk_repartitions_by_order_between_sku_join_and_aggregation(
    spark, guest_dir, stored_plans
):
    discover_jobs()["refund_risk_model"](spark, guest_dir)
    (subplan,) = re.findall(
        r"(?s)partial_max\(excess(.*?)Join \[sku", "".join(stored_plans)
    )
    assert "Exchange hashpartitioning(order_id" in subplan


@pytest.fixture
def formed_pairs(monkeypatch):
    """Capture every pair DataFrame generated during the test, with a limit of 500 pairs per task."""
    pair_dfs = []
    generate_pairs = itemsets._pairs_in_baskets
    monkeypatch.setattr(itemsets, "PAIRS_PER_TASK", 500, raising=False)
    monkeypatch.setattr(
        itemsets,
        "_pairs_in_baskets",
        lambda *args: pair_dfs.append(generate_pairs(*args)) or pair_dfs[-1],
    )
    return pair_dfs


@pytest.fixture
def equal_baskets(spark):
    orders_df = spark.range(2_000, numPartitions=1)
    return orders_df.selectExpr(
        "string(id) AS order_id", "array('a', 'b', 'c') AS skus"
    )


def most_rows_in_a_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_frequent_itemsets_respect_pairs_per_task_limit(equal_baskets, formed_pairs):
    itemsets_df = itemsets.find_frequent_itemsets(equal_baskets, 5)
    assert_rows_equal(
        itemsets_df, [(list(skus), 2_000) for skus in ("ab", "ac", "bc", "abc")]
    )
    assert max(map(most_rows_in_a_task, formed_pairs)) <= 500


@pytest.mark.usefixtures("as_if_large")
def test_copurchase_rank_uses_shuffled_hash_join(spark, guest_dir, stored_plans):
    assert_rows_equal(
        discover_jobs()["sku_copurchase_rank"](spark, guest_dir),
        [("a", 1, 0.5), ("b", 1, 0.5)],
    )
    joins = re.findall(
        r"(?s)Window \[sum\(offer.*?(\w+Join) \[node", "".join(stored_plans)
    )
    assert set(joins) == {"ShuffledHashJoin"}


def test_frequent_pairs_respect_pairs_per_task_limit(equal_baskets, formed_pairs):
    pairs_df = itemsets.find_frequent_pairs(equal_baskets, 5)
    assert_rows_equal(
        pairs_df, [(*pair, 2_000, 2_000, 2_000) for pair in ("ab", "ac", "bc")]
    )
    assert max(map(most_rows_in_a_task, formed_pairs)) <= 500


@pytest.mark.usefixtures("as_if_large")
def test_late_refunds_are_aggregated_without_grouping_by_all_order_columns(
    spark, tmp_path, stored_plans
):
    data_dir = write_tables(
        tmp_path,
        order_feed=make_feed(
            order("A", item(1, 100)), order("B", item(1, 7)), order("C", item(1, 9))
        ),
        customers=[customer("c1")],
        refunds=[
            refund("r1", "A", -1, at=None),
            refund("r2", "A", -2, at="2030-01-03 06:00:00"),
            refund("r3", "A", -4, at="2030-01-03 06:00:01"),
            refund("r3", "A", -4, at="2030-01-03 06:00:01"),
            refund("r4", "A", None, at="2030-01-09 12:00:00"),
            refund("r5", "B", None, at="2030-01-09 12:00:00"),
        ],
    )
    assert_rows_equal(
        discover_jobs()["late_refund_restatement"](spark, data_dir),
        [(DAY, "A", 100.0, 3, -8.0, 97.0, 89.0), (DAY, "B", 7.0, 1, 0.0, 7.0, 7.0)],
    )
    grouping_keys = re.findall(r"Aggregate\(keys?=\[(.*?)\]", "".join(stored_plans))
    assert grouping_keys and not any("gross_revenue" in key for key in grouping_keys)


@pytest.mark.usefixtures("as_if_large")
def test_orders_are_repartitioned_before_aggregating_duplicates(
    spark, guest_dir, stored_plans
):
    discover_jobs()["late_refund_summary_restatement"](spark, guest_dir)
    post_join_plan = stored_plans[0].partition("Join [customer_id")[0]
    sort_subplan = post_join_plan.rpartition("Sort [batch_date")[2]
    assert re.search(
        r"Exchange hashpartitioning\(batch_date\S+ order_pos", sort_subplan
    )


def test_weekly_totals_are_repartitioned_before_comparison(spark, guest_dir, plan_of):
    bridge_df = discover_jobs()["revenue_price_volume_bridge"](spark, guest_dir)
    subplan = plan_of(bridge_df).partition("explode(")[2].partition("Aggregate")[0]
    assert re.search(
        r"hashpartitioning\(city\S+ sku\S+ \d+\), REPARTITION_BY_NUM", subplan
    )
    assert_rows_equal(bridge_df.drop("week"), [("Paris", 0.0, 64.0, 0.0, 0.0, 64.0)])


@pytest.mark.usefixtures("as_if_large")
def test_sales_are_repartitioned_before_aggregating_customer_features(
    spark, guest_dir, stored_plans
):
    assert_rows_equal(
        discover_jobs()["customer_segments"](spark, guest_dir),
        [("c1", 0, 8, 8.0, 0.0, 0)],
    )
    subplan = (
        stored_plans[0].partition("partial_max(batch_date")[2].partition("Window")[0]
    )
    assert re.search(
        r"\(customer_id\S+ batch_date\S+ \d+\), REPARTITION_BY_NUM", subplan
    )

"""Tests for query plan properties that determine whether a job scales on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    add_parquet_file,
    assert_rows_equal,
    customer,
    make_feed,
    item,
    order,
    refund,
    read_table_rows,
)
from tillbook.catalog import discover_jobs
from tillbook.operators import itemsets
from tillbook.operators.revenue import compute_order_totals
from tillbook.plans.consolidation import clean_orders
from tillbook.sources.inputs import read_inputs
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import (
    SHARED_FOLDER_SETTING,
    IterationCheckpointer,
    materialize,
    get_shared_dir,
)

JOBS = discover_jobs()
SINGLE_PASS_JOBS = [
    "stage_daily_summary",
    "sales_cube",
    "city_revenue_trend",
    "daily_revenue_anomalies",
    "channel_mix_by_city",
    "cohort_retention",
    "rolling_active_customers",
    "revenue_by_booking_date",
    "duplicate_order_inflation",
    "excluded_customer_revenue",
    "refund_reconciliation",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tally(spark):
    """Count rows processed by an instrumented DataFrame across all query executions, not just the last."""
    row_count = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: row_count.add(1) or True, "boolean"
    ).asNondeterministic()
    return SimpleNamespace(seen=row_count, at=lambda df: df.where(count_row_udf()))


@pytest.fixture
def feed_scans(small_dir, tally, monkeypatch):
    original_read = TableReader.__getitem__

    def read_and_count(reader, name):
        return (
            tally.at(original_read(reader, name))
            if name == "order_feed"
            else original_read(reader, name)
        )

    monkeypatch.setattr(TableReader, "__getitem__", read_and_count)
    return lambda: tally.seen.value / len(read_table_rows(small_dir, "order_feed"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "scans"),
    [
        # One scan each for the batch dates, the rejected rows and the revenue.
        ("daily_sales", 3),
        ("daily_sales_keep_first", 3),
        ("daily_sales_previous_day", 3),
        ("sales_cube", 1),
        ("customer_order_sequence", 1),
    ],
)
def test_feed_scan_count_per_job(spark, small_dir, feed_scans, name, scans):
    JOBS[name](spark, small_dir).collect()
    assert feed_scans() == scans


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["sku_pair_affinity", "sku_copurchase_rank"])
def test_sku_pairs_are_generated_once(spark, tmp_path, tally, monkeypatch, name):
    baskets = [order(f"o{n}", *[item(1, 1, sku) for sku in "abc"]) for n in range(5)]
    add_parquet_file(tmp_path, "order_feed", make_feed(*baskets))
    add_parquet_file(tmp_path, "customers", [customer("c1")])
    generate_pairs = itemsets._pairs_in_baskets
    monkeypatch.setattr(
        itemsets, "_pairs_in_baskets", lambda *args: tally.at(generate_pairs(*args))
    )
    JOBS[name](spark, str(tmp_path)).collect()
    assert tally.seen.value == 15


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_report_plan_scans_feed_once_with_column_pruning(
    spark, small_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert plan.count("order_feed.parquet") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)
    for schema in re.findall("ReadSchema: (.*)", plan):
        assert not re.search("sku|first_name|last_name|email|reason", schema)


def test_date_and_business_rule_filters_are_pushed_down(spark, small_dir, plan_of):
    day = read_inputs(spark, small_dir).days[-1]
    inputs = read_inputs(spark, small_dir, [day])
    plan = plan_of(compute_order_totals(inputs.orders, inputs.customers))
    pushed_filters = " ".join(re.findall("PushedFilters: (.*)", plan))
    for condition in (f"batch_date,{day}", "payment_status,paid", "is_active,true"):
        assert f"EqualTo({condition})" in pushed_filters


def test_partitioned_feed_is_pruned_to_run_date(spark, tmp_path, plan_of):
    rows = make_feed(
        order("A", item(1, 5)), order("B", item(1, 5), day=DAY.replace(month=2))
    )
    add_parquet_file(tmp_path / "flat", "order_feed", rows)
    orders_df = TableReader(spark, str(tmp_path / "flat"))["order_feed"]
    orders_df.write.partitionBy("batch_date").parquet(
        str(tmp_path / "order_feed.parquet")
    )
    add_parquet_file(tmp_path, "customers", [customer("c1")])
    add_parquet_file(tmp_path, "refunds", [refund("r", "A", -1), refund("s", "B", -1)])
    inputs = read_inputs(spark, str(tmp_path), [DAY])
    assert re.search(rf"PartitionFilters: .*{DAY}", plan_of(inputs.orders))
    history_df = clean_orders(inputs)
    assert re.search(
        "(?s)HashAggregate.*LeftSemi", plan_of(history_df).partition("\n\n")[0]
    )
    assert_rows_equal(history_df.select("order_id", "net_revenue"), [("A", 4.0)])


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    paths = [Path(path.removeprefix("file:")) for path in first_df.inputFiles()]
    assert all(path.exists() for path in paths)
    assert checkpointer.store(first_df.where("id > 0")).count() == 2
    assert not any(path.exists() for path in paths)


def test_intermediate_tables_are_written_to_shared_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in paths
    )


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_only_local_session_falls_back_to_local_dir():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:/jobs/"})
        )
        == "hdfs:/jobs"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(make_stub_session("yarn", {}))
    local_session = make_stub_session("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)

"""Merges into stored tables are complete, repeatable, and survive a stop."""

from datetime import timedelta

import pytest

from tests.dirty_data import generate_dirty_tables
from tests.support import (
    DAY,
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    customer,
    make_feed,
    get_file_mtimes,
    item,
    order,
    refund,
    stopping_at,
    write_tables,
)
from tillbook.errors import MissingInputError
from tillbook.plans import duckdb_sql
from tillbook.plans.consolidation import consolidate
from tillbook.plans.corrections import (
    late_refund_restatement,
    merge_resent_orders,
    restate_refunds,
)
from tillbook.plans.customers import customer_master_upsert, customer_version_history
from tillbook.plans.outputs import Outputs
from tillbook.sources.inputs import read_inputs, read_refunds
from tillbook.storage.run_log import RunLog
from tillbook.storage.tables import create_empty_df

NEXT_DAY = DAY + timedelta(days=1)
THIRD_DAY = DAY + timedelta(days=2)


@pytest.fixture
def data_dir(tmp_path):
    kept, changed, dropped = (
        order(name, item(1, 10)) for name in ("kept", "changed", "dropped")
    )
    alone = order("alone", item(1, 3), day=NEXT_DAY)
    other = order("other", item(1, 1), day=THIRD_DAY)
    resent = [kept, {**changed, "channel": None}, order("added", item(1, 2))]
    return write_tables(
        tmp_path / "in",
        order_feed=make_feed(kept, changed, dropped, alone, other),
        order_resends=make_feed(*resent, {**alone, "payment_status": "failed"}),
        customers=[customer("c1")],
    )


def get_net_revenue_by_order(outputs):
    return {
        row.order_id: row.net_revenue for row in outputs.orders_clean.read().collect()
    }


def test_restated_tables_equal_those_of_a_run_with_all_refunds(
    spark, dirty_dir, output_dir
):
    late_refund_restatement(spark, dirty_dir, output_dir)
    outputs = Outputs(spark, output_dir)
    assert_matches_sql(
        outputs.orders_clean.read(), dirty_dir, duckdb_sql.ORDER_HISTORY_LOAD
    )
    assert_matches_sql(
        outputs.daily_city_sales.read(), dirty_dir, duckdb_sql.DAILY_SALES
    )
    restated = get_file_mtimes(output_dir)
    assert restate_refunds(outputs, read_refunds(spark, dirty_dir)) == []
    assert get_file_mtimes(output_dir) == restated


def test_a_refund_is_late_only_after_six_on_the_next_morning(spark, data_dir):
    times = [None, f"{NEXT_DAY} 06:00:00", f"{NEXT_DAY} 06:00:00.000001"]
    add_parquet_file(data_dir, "refunds", [refund("r", "kept", -1, at) for at in times])
    assert_rows_equal(
        late_refund_restatement(spark, data_dir),
        [(DAY, "kept", 10.0, 1, -1.0, 8.0, 7.0)],
    )


def test_a_stopped_restatement_is_completed_by_the_next(spark, data_dir, output_dir):
    outputs = consolidate(spark, data_dir, output_dir)
    add_parquet_file(data_dir, "refunds", [refund("r", "alone", -1)])
    with stopping_at(RunLog, "begin"):
        restate_refunds(outputs, read_refunds(spark, data_dir))
    assert restate_refunds(outputs, read_refunds(spark, data_dir)) == [NEXT_DAY]
    assert get_net_revenue_by_order(outputs)["alone"] == 2
    assert_rows_equal(
        outputs.daily_city_sales.read([NEXT_DAY]).select("net_revenue_eur"), [(2.0,)]
    )


def test_resent_days_are_merged_once_and_other_days_left_alone(
    spark, data_dir, output_dir
):
    outputs = consolidate(spark, data_dir, output_dir)
    other_day = get_file_mtimes(f"{outputs.orders_clean.path}/batch_date={THIRD_DAY}")
    resent = read_inputs(spark, data_dir, orders_table="order_resends")
    assert_rows_equal(
        merge_resent_orders(outputs, resent),
        [
            (DAY, "added", "insert", None, 2.0),
            (DAY, "changed", "update", 10.0, 10.0),
            (DAY, "dropped", "delete", 10.0, None),
            (NEXT_DAY, "alone", "delete", 3.0, None),
        ],
    )
    assert get_net_revenue_by_order(outputs) == {
        "kept": 10,
        "changed": 10,
        "added": 2,
        "other": 1,
    }
    merged = get_file_mtimes(output_dir)
    assert other_day.items() <= merged.items()
    assert merge_resent_orders(outputs, resent).isEmpty()
    assert get_file_mtimes(output_dir) == merged


@pytest.mark.parametrize("stop", ["begin", "finish"])
def test_a_stopped_merge_is_completed_and_logged_once(
    spark, data_dir, output_dir, stop
):
    outputs = consolidate(spark, data_dir, output_dir)
    resent = read_inputs(spark, data_dir, orders_table="order_resends")
    with stopping_at(RunLog, stop):
        merge_resent_orders(outputs, resent)
    if stop == "finish":
        # The worst moment to stop: the old folder is gone and the new one is not there yet.
        outputs.orders_clean.replace(
            create_empty_df(spark, outputs.orders_clean.schema), [DAY]
        )
    merge_resent_orders(outputs, resent)
    assert get_net_revenue_by_order(outputs) == {
        "kept": 10,
        "changed": 10,
        "added": 2,
        "other": 1,
    }
    assert spark.read.parquet(f"{output_dir}/order_changes").count() == 4


def test_a_stopped_merge_does_not_undo_a_later_run(spark, data_dir, output_dir):
    outputs = consolidate(spark, data_dir, output_dir)
    with stopping_at(RunLog, "finish"):
        merge_resent_orders(
            outputs, read_inputs(spark, data_dir, orders_table="order_resends")
        )
    consolidate(spark, data_dir, output_dir, mode="replace")
    restate_refunds(outputs, read_refunds(spark, data_dir))
    assert set(get_net_revenue_by_order(outputs)) == {
        "kept",
        "changed",
        "dropped",
        "alone",
        "other",
    }


@pytest.mark.parametrize("job", [customer_master_upsert, customer_version_history])
def test_exports_applied_one_by_one_equal_exports_applied_at_once(
    spark, tmp_path, output_dir, job
):
    snapshots = generate_dirty_tables(seed=3)["customer_snapshots"]
    days = sorted({row["snapshot_date"] for row in snapshots})
    without_ids = {"snapshot_date": days[1] + timedelta(days=1), "row_pos": 0}
    data_dir = write_tables(tmp_path / "in")
    for day in sorted([*days, without_ids["snapshot_date"]]):
        rows = [row for row in [*snapshots, without_ids] if row["snapshot_date"] == day]
        add_parquet_file(data_dir, "customer_snapshots", rows)
        if day == days[2]:
            with stopping_at(RunLog, "finish"):
                job(spark, data_dir, output_dir)
        else:
            job(spark, data_dir, output_dir)
    applied = get_file_mtimes(output_dir)
    statement = getattr(duckdb_sql, job.__name__.upper())
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, statement)
    assert get_file_mtimes(output_dir) == applied


@pytest.mark.parametrize("job", [customer_master_upsert, customer_version_history])
def test_late_exports_give_the_table_of_a_fresh_run(spark, tmp_path, output_dir, job):
    def exported(account, day, row_pos=0):
        return [{**customer(account), "snapshot_date": day, "row_pos": row_pos}]

    data_dir = write_tables(
        tmp_path / "in", customer_snapshots=exported("a", THIRD_DAY)
    )
    job(spark, data_dir, output_dir)
    for late in (exported("b", NEXT_DAY), exported("c", THIRD_DAY, row_pos=1)):
        add_parquet_file(data_dir, "customer_snapshots", late)
        statement = getattr(duckdb_sql, job.__name__.upper())
        assert_matches_sql(job(spark, data_dir, output_dir), data_dir, statement)
    pruned_dir = write_tables(
        tmp_path / "pruned", customer_snapshots=exported("d", DAY)
    )
    with pytest.raises(MissingInputError, match="needs a rebuild"):
        job(spark, pruned_dir, output_dir)

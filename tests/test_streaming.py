"""Streaming jobs produce the same tables regardless of arrival order or failure point."""

import os
import random
from pathlib import Path

import pytest

from tests.dirty_data import FILE_DAYS, generate_dirty_tables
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
from tillbook.catalog import discover_jobs
from tillbook.plans.duckdb_sql import DAILY_SALES
from tillbook.plans.outputs import Outputs
from tillbook.plans.reruns import summarize_outputs
from tillbook.storage.run_log import RunLog
from tillbook.streaming import duckdb_sql
from tillbook.streaming.consolidation import consolidate_arrivals
from tillbook.streaming.orders import (
    stream_order_dedup,
    stream_reject_rate_alerts,
    stream_unpaid_orders,
)
from tillbook.trace.duckdb_sql import STAGE_PUBLISH

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_exactly_once_with_out_of_order_arrivals_and_crashes(
    spark, tmp_path, output_dir, name
):
    tables = generate_dirty_tables(seed=2)
    data_dir = write_tables(tmp_path / "in", customers=tables["customers"])

    def append_and_run(batch_index):
        for table in ("order_feed", "refunds"):
            add_parquet_file(data_dir, table, tables[table][batch_index::4])
        return STREAMING_JOBS[name](spark, data_dir, output_dir)

    with stopping_at(RunLog, "begin"):
        append_and_run(0)
    append_and_run(1)
    with stopping_at(RunLog, "finish"):
        append_and_run(2)
    expected_sql = getattr(duckdb_sql, name.upper())
    assert_matches_sql(append_and_run(3), data_dir, expected_sql)

    mtimes_before = get_file_mtimes(output_dir)
    assert_matches_sql(
        STREAMING_JOBS[name](spark, data_dir, output_dir), data_dir, expected_sql
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_earlier_duplicate_moves_order_without_rewriting_other_weeks(
    spark, tmp_path, output_dir
):
    march = DAY.replace(month=3)
    june = DAY.replace(month=6, day=3)
    orders = make_feed(order("A", day=march), order("B", day=june))
    data_dir = write_tables(tmp_path / "in", order_feed=orders)
    stream_order_dedup(spark, data_dir, output_dir)
    june_mtimes = get_file_mtimes(f"{output_dir}/first_paid_orders/week={june}")
    add_parquet_file(data_dir, "order_feed", make_feed(order("A", channel=None)))
    deduped_df = stream_order_dedup(spark, data_dir, output_dir)
    assert_rows_equal(
        deduped_df.select("order_id", "batch_date", "channel", "paid_copies"),
        [("A", DAY, None, 2), ("B", june, "web", 1)],
    )
    assert june_mtimes and june_mtimes.items() <= get_file_mtimes(output_dir).items()


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path, output_dir):
    add_parquet_file(tmp_path / "in", "order_feed", make_feed(order("A")))
    stream_order_dedup(spark, str(tmp_path / "in"), output_dir)
    mtimes_before = get_file_mtimes(tmp_path / "in")
    add_parquet_file(
        tmp_path / "in", "order_feed", make_feed(order("B", day=DAY.replace(day=1)))
    )
    for new_file in get_file_mtimes(tmp_path / "in").keys() - mtimes_before.keys():
        os.utime(new_file, (1e9, 1e9))
    assert stream_order_dedup(spark, str(tmp_path / "in"), output_dir).count() == 2


def test_alert_is_retracted_when_late_rows_lower_reject_rate(
    spark, tmp_path, output_dir
):
    orders = make_feed(
        order("A", *[item(1, -1)] * 3), order("P", item(1, 1), at="0001-01-01")
    )
    data_dir = write_tables(tmp_path / "in", order_feed=orders)
    alerts = stream_reject_rate_alerts(spark, data_dir, output_dir).collect()
    assert sorted(alert.window_start.hour for alert in alerts) == [8, 10, 12]
    add_parquet_file(data_dir, "order_feed", make_feed(order("B", *[item(1, 1)] * 57)))
    assert stream_reject_rate_alerts(spark, data_dir, output_dir).isEmpty()


def test_order_becomes_overdue_on_any_later_file_and_is_updated_when_settled(
    spark, tmp_path, output_dir
):
    def append_and_run(row):
        add_parquet_file(tmp_path / "in", "order_feed", make_feed(row))
        return stream_unpaid_orders(spark, str(tmp_path / "in"), output_dir)

    deadline = DAY.replace(day=4)
    paid_date = DAY.replace(day=20)
    assert_rows_equal(append_and_run(order("A", status="pending")), [])
    assert_rows_equal(
        append_and_run(order(None, status=None, day=deadline)),
        [("A", DAY, deadline, None, None)],
    )
    assert_rows_equal(
        append_and_run(order("A", day=paid_date)),
        [("A", DAY, deadline, paid_date, "paid")],
    )
    assert_rows_equal(
        append_and_run(order("A", status="cancelled", day=DAY.replace(day=1))), []
    )


def test_new_week_of_pending_orders_does_not_rewrite_earlier_weeks(
    spark, tmp_path, output_dir
):
    def append_and_run(*rows):
        add_parquet_file(tmp_path / "in", "order_feed", make_feed(*rows))
        overdue_df = stream_unpaid_orders(spark, str(tmp_path / "in"), output_dir)
        return sorted(row.order_id for row in overdue_df.collect())

    sunday = DAY.replace(month=3, day=3)
    tuesday = DAY.replace(month=3, day=5)
    assert append_and_run(
        order("A", status="pending"), order("B", status="pending", day=sunday)
    ) == ["A"]
    first_week_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output_dir).items()
        if "=2029" in str(path)
    }
    assert append_and_run(order("C", status="pending", day=tuesday)) == ["A", "B"]
    assert (
        first_week_mtimes
        and first_week_mtimes.items() <= get_file_mtimes(output_dir).items()
    )


def test_new_day_does_not_read_journal_files_of_other_days(spark, tmp_path, output_dir):
    orders = make_feed(
        order("A", item(1, 10)), order("unpaid", item(1, 10), status="failed")
    )
    data_dir = write_tables(
        tmp_path / "in", order_feed=orders, customers=[customer("c1")]
    )
    consolidate_arrivals(spark, data_dir, output_dir)
    (journal_file,) = Path(output_dir, "arrivals").rglob("*.parquet")
    assert b"unpaid" not in journal_file.read_bytes()
    # Corrupt the file so that any run that reads it fails.
    journal_file.write_bytes(bytes(journal_file.stat().st_size))
    next_day = DAY.replace(day=3)
    add_parquet_file(
        data_dir, "order_feed", make_feed(order("B", item(1, 5), day=next_day))
    )
    assert consolidate_arrivals(spark, data_dir, output_dir) == [next_day]
    assert Outputs(spark, output_dir).orders_clean.read().count() == 2


def test_out_of_order_daily_files_match_batch_outputs(spark, tmp_path, output_dir):
    tables = generate_dirty_tables(seed=2)
    data_dir = write_tables(tmp_path / "in", **{**tables, "order_feed": []})
    days = random.Random(0).sample(FILE_DAYS, len(FILE_DAYS))

    def append_and_run(batch_dates):
        for day in batch_dates:
            rows = [row for row in tables["order_feed"] if row["batch_date"] == day]
            add_parquet_file(data_dir, "order_feed", rows)
        return consolidate_arrivals(spark, data_dir, output_dir)

    assert append_and_run(days[:4]) == sorted(days[:4])
    with stopping_at(RunLog, "finish"):
        append_and_run(days[4:7])
    assert append_and_run(days[7:]) == sorted(days[4:])
    outputs = Outputs(spark, output_dir)
    assert_matches_sql(outputs.daily_city_sales.read(), data_dir, DAILY_SALES)
    assert_matches_sql(summarize_outputs(outputs), data_dir, STAGE_PUBLISH)

    mtimes_before = get_file_mtimes(output_dir)
    assert append_and_run([]) == []
    assert get_file_mtimes(output_dir) == mtimes_before


def test_each_run_uses_latest_customers_and_refunds(spark, tmp_path, output_dir):
    first_order, second_order = make_feed(
        order("A", item(1, 10)), order("B", item(1, 5))
    )
    data_dir = write_tables(tmp_path / "in", order_feed=[first_order])
    consolidate_arrivals(spark, data_dir, output_dir)
    write_tables(
        data_dir,
        order_feed=[second_order],
        customers=[customer("c1")],
        refunds=[refund("r", "B", -1)],
    )
    consolidate_arrivals(spark, data_dir, output_dir)
    history_df = Outputs(spark, output_dir).orders_clean.read()
    assert_rows_equal(
        history_df.select("order_id", "net_revenue"), [("A", 10.0), ("B", 4.0)]
    )

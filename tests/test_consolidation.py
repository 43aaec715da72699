"""Tests for the consolidation business rules, its four outputs, reruns and crash recovery."""

from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from tests.support import (
    DAY,
    add_parquet_file,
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
from tillbook.plans.consolidation import (
    consolidate,
    get_batch_date,
    run_daily_consolidation,
)
from tillbook.plans.history import query_history
from tillbook.plans.outputs import Outputs
from tillbook.plans.reruns import resume, summarize_outputs
from tillbook.storage.run_log import RunLog
from tillbook.storage.tables import DatePartitionedDataset
from tillbook.trace.figures import sort_summary

EVE = DAY - timedelta(days=1)
NEXT_DAY = DAY + timedelta(days=1)
CUSTOMERS = [
    customer("c1", email="c1@shop.example"),
    customer("c2"),
    customer("c3", "Lyon", is_active=False),
    customer("c4", None),
    customer("c5", "Lyon"),
]
ORDERS = [
    order("A", item(2, 10), item(1, -5)),
    order("B", item(3, 0), item(1, 4.5)),
    order("C", item(9, 1), customer="c2", status="pending"),
    order("C", item(1, 7), customer="c2", channel="app"),
    order("C", item(2, 7), customer="c2"),
    order("D", item(1, 8), item(1, -1), customer="c3", channel="app"),
    order("E", item(1, 6), customer="c9"),
    order("F", item(1, 3), customer="c4"),
    order(
        "G",
        item(1, 5),
        item(4, None),
        customer="c5",
        channel="app",
        at=f"{EVE}T23:59:59",
    ),
    order("H", item(2, -2), customer="c5", channel="app"),
    order("I", customer="c5"),
    order("J", item(None, 2), customer="c5", channel=None),
    order("J", item(None, 3), customer="c5"),
    order(None, item(1, 9)),
    order("L", item(1, -9), status="Paid"),
]
REFUNDS = [
    refund("r1", "A", -1.25),
    refund("r2", "A", -0.75, at="2030-02-15 08:00:00"),
    refund("r3", "C", -1),
    refund("r4", "G", -8),
    refund("r5", "H", -2),
    refund("r6", "Z", -3),
]
SUMMARY_HEADER = (
    "date;city;channel;orders_count;unique_customers;items_sold;"
    "gross_revenue_eur;refunds_eur;net_revenue_eur\n"
)
EXPECTED_RUN_TOTALS = (DAY, 6, 42.5, 4, 4, 3)


def shop(folder, *orders):
    return write_tables(
        folder, order_feed=make_feed(*orders), customers=CUSTOMERS, refunds=REFUNDS
    )


def read_csv_texts(output_dir, export, day=DAY):
    partition_dir = Path(output_dir, export, f"batch_date={day}")
    return [path.read_text() for path in partition_dir.glob("*.csv")]


@pytest.fixture
def one_day(tmp_path):
    return shop(tmp_path / "one_day", *ORDERS)


@pytest.fixture
def two_days(tmp_path):
    return shop(tmp_path / "two_days", *ORDERS, order("A", item(1, 10), day=NEXT_DAY))


def test_consolidate_writes_expected_outputs(spark, one_day, output_dir):
    outputs = consolidate(spark, one_day, output_dir, DAY)
    assert_rows_equal(
        outputs.orders_clean.read().drop("batch_date", "created_at"),
        [
            ("A", 20.0, "c1", "web", "Paris", -2.0, 18.0, DAY, 2),
            ("B", 4.5, "c1", "web", "Paris", 0.0, 4.5, DAY, 4),
            ("C", 21.0, "c2", "app", "Paris", -1.0, 20.0, DAY, 3),
            ("F", 3.0, "c4", "web", None, 0.0, 3.0, DAY, 1),
            ("G", 5.0, "c5", "app", "Lyon", -8.0, -3.0, EVE, 1),
            ("J", 0.0, "c5", "web", "Lyon", 0.0, 0.0, DAY, 0),
        ],
    )
    assert read_csv_texts(output_dir, "daily_summary") == [
        SUMMARY_HEADER + "2030-01-01;Lyon;app;1;1;1;5.00;-8.00;-3.00\n"
        "2030-01-02;Lyon;web;1;1;0;0.00;0.00;0.00\n"
        "2030-01-02;Paris;app;1;1;3;21.00;-1.00;20.00\n"
        "2030-01-02;Paris;web;2;1;6;24.50;-2.00;22.50\n"
    ]
    assert read_csv_texts(output_dir, "rejected_items") == [
        "sku;qty;unit_price;order_id;customer_id;channel;created_at;payment_status\n"
        "s1;1;-5.00;A;c1;web;2030-01-02 12:00:00;paid\n"
        "s1;1;-1.00;D;c3;app;2030-01-02 12:00:00;paid\n"
        "s1;2;-2.00;H;c5;app;2030-01-02 12:00:00;paid\n"
    ]
    history_df = query_history(outputs, "SELECT * FROM daily_city_sales")
    assert_rows_equal(history_df, outputs.daily_summary.read().collect())


def test_keep_first_ignores_duplicates_in_revenue_rejects_and_null_fill(
    spark, tmp_path, output_dir
):
    duplicate_orders = [order("B", item(1, -7)), order(None, item(1, -8))]
    data_dir = shop(tmp_path / "in", *ORDERS, *duplicate_orders)
    outputs = consolidate(spark, data_dir, output_dir, duplicates="keep_first")
    assert_rows_equal(
        outputs.daily_city_sales.read().drop("batch_date"),
        [
            (EVE, "Lyon", "app", 1, 1, 1, 5.0, -8.0, -3.0),
            (DAY, "Paris", "app", 1, 1, 1, 7.0, -1.0, 6.0),
            (DAY, "Paris", "web", 2, 1, 6, 24.5, -2.0, 22.5),
        ],
    )
    assert_rows_equal(
        outputs.rejected_items.read().select("order_id"),
        [("A",), ("D",), ("H",), (None,)],
    )


def test_duplicate_customer_doubles_gross_but_not_refunds(spark, one_day, output_dir):
    add_parquet_file(one_day, "customers", [customer("c1", "Albi")])
    orders_df = (
        consolidate(spark, one_day, output_dir)
        .orders_clean.read()
        .filter("order_id = 'A'")
    )
    assert_rows_equal(
        orders_df.select("city", "gross_revenue", "net_revenue"), [("Albi", 40.0, 38.0)]
    )


def test_multi_day_run_matches_incremental_runs(spark, two_days, tmp_path):
    multi_day = consolidate(spark, two_days, str(tmp_path / "together"), DAY, NEXT_DAY)
    run_daily_consolidation(
        spark, two_days, str(tmp_path / "alone"), run_date=str(NEXT_DAY)
    )
    first_day_mtimes = {
        p: t
        for p, t in get_file_mtimes(tmp_path / "alone").items()
        if str(DAY) in str(p)
    }
    incremental = consolidate(spark, two_days, str(tmp_path / "alone"), NEXT_DAY)
    assert_rows_equal(
        incremental.orders_clean.read(), multi_day.orders_clean.read().collect()
    )
    assert_rows_equal(
        summarize_outputs(incremental),
        [EXPECTED_RUN_TOTALS, (NEXT_DAY, 1, 8.0, 1, 1, 0)],
    )
    assert first_day_mtimes.items() <= get_file_mtimes(tmp_path / "alone").items()
    assert incremental.rejected_items.days() == [DAY]
    assert all(
        str(DAY) in path for path in incremental.orders_clean.read([DAY]).inputFiles()
    )


def test_append_accumulates_history_and_replace_overwrites_it(
    spark, one_day, output_dir
):
    consolidate(spark, one_day, output_dir)
    assert_rows_equal(
        summarize_outputs(consolidate(spark, one_day, output_dir)),
        [(DAY, 12, 85.0, 8, 4, 3)],
    )
    assert_rows_equal(
        summarize_outputs(consolidate(spark, one_day, output_dir, mode="replace")),
        [EXPECTED_RUN_TOTALS],
    )


def test_replace_with_no_sales_clears_partition(spark, two_days, tmp_path, output_dir):
    consolidate(spark, two_days, output_dir)
    unpaid_dir = shop(tmp_path / "unpaid", order("A", item(1, -1), status="failed"))
    outputs = consolidate(spark, unpaid_dir, output_dir, mode="replace")
    assert_rows_equal(
        summarize_outputs(outputs),
        [(DAY, 0, 0.0, 0, 0, 0), (NEXT_DAY, 1, 8.0, 1, 1, 0)],
    )
    assert read_csv_texts(output_dir, "daily_summary") == [SUMMARY_HEADER]
    assert read_csv_texts(output_dir, "rejected_items") == []


@pytest.mark.parametrize("missing", ["order_feed", "customers", "refunds"])
def test_missing_table_raises_before_writing(spark, tmp_path, output_dir, missing):
    tables = {
        "order_feed": make_feed(*ORDERS),
        "customers": CUSTOMERS,
        "refunds": REFUNDS,
    }
    for name in tables.keys() - {missing}:
        add_parquet_file(tmp_path / "in", name, tables[name])
    with pytest.raises(MissingInputError):
        consolidate(spark, str(tmp_path / "in"), output_dir)
    assert not Path(output_dir).exists()


def test_missing_day_raises_unless_skipping_is_enabled(spark, one_day, output_dir):
    with pytest.raises(MissingInputError, match=str(NEXT_DAY)):
        consolidate(spark, one_day, output_dir, DAY, NEXT_DAY)
    assert not Path(output_dir).exists()
    outputs = consolidate(
        spark, one_day, output_dir, DAY, NEXT_DAY, skip_missing_days=True
    )
    assert outputs.complete_days() == {DAY}


@pytest.mark.parametrize(
    "text", ["2030-02-30", "20300102", "2030-1-2", "2030-W01-3", "", "soon"]
)
def test_invalid_run_date_raises(text):
    with pytest.raises(ValueError):
        get_batch_date(text)


def test_run_date_defaults_to_today_in_paris():
    today_at_start = datetime.now(ZoneInfo("Europe/Paris")).date()
    run_date = get_batch_date() + timedelta(days=1)
    assert today_at_start <= run_date <= datetime.now(ZoneInfo("Europe/Paris")).date()


@pytest.mark.parametrize(
    "lost", ["rejected_items", "daily_summary", "daily_city_sales"]
)
def test_resume_reprocesses_partially_written_day(spark, two_days, output_dir, lost):
    outputs = consolidate(spark, two_days, output_dir, NEXT_DAY)
    complete_day_mtimes = {
        p: t for p, t in get_file_mtimes(output_dir).items() if str(NEXT_DAY) in str(p)
    }
    with stopping_at(
        DatePartitionedDataset, "_save", lambda table, *_: table.path.endswith(lost)
    ):
        consolidate(spark, two_days, output_dir, DAY)
    assert outputs.orders_clean.read([DAY]).count() == 6

    assert resume(spark, two_days, output_dir) == [DAY]
    assert_rows_equal(
        summarize_outputs(outputs), [EXPECTED_RUN_TOTALS, (NEXT_DAY, 1, 8.0, 1, 1, 0)]
    )
    resumed_mtimes = get_file_mtimes(output_dir)
    assert complete_day_mtimes.items() <= resumed_mtimes.items()
    assert resume(spark, two_days, output_dir) == []
    assert get_file_mtimes(output_dir) == resumed_mtimes


def test_crashed_rerun_marks_completed_day_incomplete(spark, one_day, output_dir):
    consolidate(spark, one_day, output_dir)
    with stopping_at(RunLog, "finish"):
        consolidate(spark, one_day, output_dir)
    outputs = Outputs(spark, output_dir)
    assert resume(spark, one_day, output_dir) == [DAY]
    assert_rows_equal(summarize_outputs(outputs), [EXPECTED_RUN_TOTALS])


def test_sort_summary_uses_code_point_order(spark, dirty_dir):
    keys = [row[:4] for row in sort_summary(spark, dirty_dir).collect()]
    assert keys == sorted(keys)

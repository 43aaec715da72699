"""Tests for dated file delivery, the reject ledger and erasure, using hand-computed results."""

from datetime import timedelta
from pathlib import Path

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
from tillbook.plans.corrections import late_refund_summary_restatement
from tillbook.plans.delivery import deliver_files, list_delivered_files
from tillbook.plans.erasure import customer_erasure, erase_accounts, get_pii_tables
from tillbook.plans.recovery import (
    reject_ledger,
    rejected_items_recovery,
    reconcile_ledger,
)
from tillbook.plans.reruns import resent_day_impact
from tillbook.sources.tables import TableReader
from tillbook.storage.run_log import RunLog

NEXT_DAY = DAY + timedelta(days=1)
REJECTS_HEADER = (
    "sku;qty;unit_price;order_id;customer_id;channel;created_at;payment_status\n"
)


def test_delivery_names_files_by_date_and_rerun_preserves_other_days(
    spark, tmp_path, output_dir
):
    orders = make_feed(
        order("Z", item(2, -1, "é;\n"), item(1, 5), item(None, -3, "a")),
        order("A", item(1, -0.5), at=None),
        order("B", status="failed", day=NEXT_DAY),
    )
    data_dir = write_tables(
        tmp_path / "in", order_feed=orders, customers=[customer("c1")]
    )
    with pytest.raises(MissingInputError):
        deliver_files(spark, data_dir, output_dir, "2030-01-09")
    assert not Path(output_dir).exists()
    assert deliver_files(spark, data_dir, output_dir, "2030-01-01", "2030-01-09") == [
        DAY,
        NEXT_DAY,
    ]
    rejects_path = Path(output_dir, f"rejected_items_{DAY}.csv")
    assert rejects_path.read_text("utf-8") == (
        f'{REJECTS_HEADER}"é;\n";2;-1.00;Z;c1;web;{DAY} 12:00:00;paid\n'
        f"a;;-3.00;Z;c1;web;{DAY} 12:00:00;paid\ns1;1;-0.50;A;c1;web;;paid\n"
    )
    expected_files = [
        (f"daily_summary_{DAY}.csv", 1, 5.0),
        (f"daily_summary_{NEXT_DAY}.csv", 0, 0.0),
        (rejects_path.name, 3, -2.5),
    ]
    totals_df = list_delivered_files(spark, output_dir).select(
        "file_name", "data_rows", "control_total"
    )
    assert_rows_equal(totals_df, expected_files)
    assert sorted(path.name for path in Path(output_dir).glob("[!.]*")) == [
        row[0] for row in expected_files
    ]

    next_day_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output_dir).items()
        if str(NEXT_DAY) in path.name
    }
    corrected_dir = write_tables(
        tmp_path / "corrected", order_feed=make_feed(order("Z", item(1, 5)))
    )
    deliver_files(spark, corrected_dir, output_dir, DAY)
    assert rejects_path.read_text() == REJECTS_HEADER
    assert next_day_mtimes.items() <= get_file_mtimes(output_dir).items()


def test_reconciliation_classifies_rejected_items_and_is_idempotent(
    spark, tmp_path, output_dir
):
    invalid_orders = [
        order(order_id, item(2, -3)) for order_id in ("repriced", "withdrawn", "open")
    ]
    resent_orders = [
        order("repriced", item(2, 3)),
        invalid_orders[2],
        order(None, item(1, -1, sku=None)),
    ]
    other_orders = [
        order(None, item(1, 4, sku=None)),
        order("later", item(1, -1), day=NEXT_DAY),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        order_feed=make_feed(*invalid_orders, *other_orders),
        order_resends=make_feed(*resent_orders),
    )
    assert_rows_equal(
        rejected_items_recovery(spark, data_dir, output_dir),
        [
            ("repriced", "s1", DAY, 1, 0, "repriced", 6.0),
            ("withdrawn", "s1", DAY, 1, 0, "withdrawn", 0.0),
            ("open", "s1", DAY, 1, 1, "open", 0.0),
            ("later", "s1", NEXT_DAY, 1, 1, "open", 0.0),
            (None, None, DAY, 0, 1, "new", -4.0),
        ],
    )
    mtimes_before = get_file_mtimes(output_dir)
    tables = TableReader(spark, data_dir)
    ledger = reject_ledger(spark, output_dir)
    assert reconcile_ledger(ledger, tables["order_feed"], tables["order_resends"]) == []
    assert get_file_mtimes(output_dir) == mtimes_before


def test_erasure_removes_pii_and_preserves_unaffected_partitions(
    spark, tmp_path, output_dir
):
    exports = [
        ("gone-for-good", DAY),
        ("stays", DAY),
        (None, DAY),
        ("asks-later", NEXT_DAY),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        customer_snapshots=[
            {**customer(customer_id), "snapshot_date": day, "row_pos": n}
            for n, (customer_id, day) in enumerate(exports)
        ],
        customers=[customer("stays", is_active=False), customer("asks-later")],
        order_feed=make_feed(
            *[
                order(f"o{n}", item(1, 5), customer=c, day=d)
                for n, (c, d) in enumerate(exports)
            ]
        ),
    )
    assert_rows_equal(
        customer_erasure(spark, data_dir, output_dir),
        [
            ("customer_exports", DAY, 3, 1, 2, 1, None),
            ("customer_exports", NEXT_DAY, 1, 0, 1, 1, None),
            ("orders_clean", DAY, 2, 1, 2, 1, 10.0),
            ("orders_clean", NEXT_DAY, 1, 0, 1, 1, 5.0),
        ],
    )
    first_day_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(output_dir).items()
        if str(DAY) in str(path)
    }
    accounts_df = spark.sql(
        "SELECT explode(array('asks-later', 'gone-for-good', NULL)) AS customer_id"
    )
    with stopping_at(RunLog, "finish"):
        erase_accounts(accounts_df, output_dir)
    assert erase_accounts(accounts_df, output_dir) == {
        "customer_exports": [],
        "orders_clean": [],
    }
    assert first_day_mtimes.items() <= get_file_mtimes(output_dir).items()
    assert (
        get_pii_tables(spark, output_dir)["customer_exports"].read([NEXT_DAY]).isEmpty()
    )
    raw_bytes = b"".join(path.read_bytes() for path in get_file_mtimes(output_dir))
    assert (
        b"stays" in raw_bytes
        and b"asks-later" not in raw_bytes
        and b"gone-for-good" not in raw_bytes
    )


def test_offsetting_late_refunds_do_not_restate_summary(spark, tmp_path):
    orders = make_feed(order("A", item(1, 10)), order("B", item(1, 10), channel="app"))
    data_dir = write_tables(tmp_path, order_feed=orders, customers=[customer("c1")])
    late_refunds = [("A", -2), ("A", None), ("B", -1), ("B", 1)]
    add_parquet_file(
        data_dir,
        "refunds",
        [refund("r", "A", -1), *(refund("r", *r, "2030-02-01") for r in late_refunds)],
    )
    assert_rows_equal(
        late_refund_summary_restatement(spark, data_dir),
        [(DAY, DAY, "Paris", "web", 10.0, 1, 2, -2.0, 9.0, 7.0)],
    )


def test_resend_is_reported_when_only_units_or_customers_change(spark, tmp_path):
    unchanged = [
        order("S", item(1, 1), channel="phone"),
        order("B", item(1, 1), channel="app"),
    ]
    before = [*unchanged, order("A", item(2, 5)), order("C", item(1, 1), channel="app")]
    after = [
        *unchanged,
        order("A", item(1, 10)),
        order("C", item(1, 1), channel="app", customer="c2"),
    ]
    data_dir = write_tables(
        tmp_path,
        order_feed=make_feed(*before),
        order_resends=make_feed(*after),
        customers=[customer("c1"), customer("c2")],
    )
    assert_rows_equal(
        resent_day_impact(spark, data_dir).drop("batch_date", "date", "city"),
        [
            ("web", 1, 1, 2, 10.0, 0.0, 10.0, 1, 1, 1, 10.0, 0.0, 10.0, 0.0),
            ("app", 2, 1, 2, 2.0, 0.0, 2.0, 2, 2, 2, 2.0, 0.0, 2.0, 0.0),
        ],
    )

"""CLI tests that run against a directory of synthetic raw exports."""

import csv
import json
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, get_file_mtimes
from tillbook.cli import main
from tillbook.plans.outputs import Outputs
from tillbook.sources.inputs import read_refunds


def make_order_json(day, price=10):
    items = [{"sku": "s1", "qty": 2, "unit_price": price}, {"qty": 1, "unit_price": -1}]
    header = dict(
        order_id=f"o{day}", customer_id="c1", channel="web", payment_status="paid"
    )
    return json.dumps(
        [{**header, "created_at": f"{day} 09:00:00", "items": items}], indent=2
    )


@pytest.fixture
def exports(tmp_path):
    exports_dir = tmp_path / "raw exports"
    exports_dir.mkdir()
    customers_csv = 'is_active,city,customer_id,note\n1,"Pau; Sud",c1,"a\nb"\n'
    (exports_dir / "customers.csv").write_text(customers_csv)
    (exports_dir / "refunds.csv").write_bytes(
        b"order_id,amount\r\no2030-01-02,-1.5\r\n"
    )
    (exports_dir / "orders_2030-01-02.json").write_text(make_order_json("2030-01-02"))
    (exports_dir / "orders_2030-01-03.json").write_text("[]")
    return exports_dir


@pytest.fixture
def run(spark, exports, output_dir):
    return lambda *args: main([*args, "--input", str(exports), "--output", output_dir])


def read_summary_lines(spark, output_dir):
    lines_df = Outputs(spark, output_dir).daily_summary.lines().filter("line_no > 1")
    return sorted(row.line_text for row in lines_df.collect())


def test_raw_exports_are_consolidated_and_can_be_queried(
    spark, run, output_dir, capsys
):
    assert run("consolidate", "2030-01-02") == 0
    assert run("morning", "--run-date", "2030-01-04") == 0
    assert read_summary_lines(spark, output_dir) == [
        '2030-01-02;"Pau; Sud";web;1;1;2;20.00;-1.50;18.50'
    ]
    assert len(Outputs(spark, output_dir).daily_summary.days()) == 2
    mtimes_before = get_file_mtimes(output_dir)
    assert run("resume") == 0
    assert get_file_mtimes(output_dir) == mtimes_before
    assert (
        main(
            ["sql", "--output", output_dir, "SELECT sum(net_revenue) FROM orders_clean"]
        )
        == 0
    )
    assert "18.50" in capsys.readouterr().out


def test_corrections_update_stored_history(spark, run, exports, output_dir):
    run("consolidate")
    (exports / "refunds.csv").write_text(
        "order_id,amount\no2030-01-02,-1.5\no2030-01-02,-3\n"
    )
    assert run("restate-refunds") == 0
    outputs = Outputs(spark, output_dir)
    assert_rows_equal(
        outputs.daily_city_sales.read().select("net_revenue_eur"), [(15.5,)]
    )
    mtimes_before = get_file_mtimes(output_dir)
    assert run("merge-resent") == 1
    assert get_file_mtimes(output_dir) == mtimes_before
    (exports / "order_resends").mkdir()
    (exports / "order_resends/orders_2030-01-02.json").write_text(
        make_order_json("2030-01-02", 11)
    )
    assert run("merge-resent") == 0
    assert_rows_equal(outputs.orders_clean.read().select("net_revenue"), [(17.5,)])
    assert_rows_equal(
        outputs.daily_city_sales.read().select("net_revenue_eur"), [(17.5,)]
    )


def test_new_json_files_are_published_exactly_once(spark, run, exports, output_dir):
    assert run("arrivals") == 0
    (exports / "orders_2030-01-01.json").write_text(make_order_json("2030-01-01"))
    (exports / "orders_2030-01-05.json").write_text('[{"order_id":')
    assert run("arrivals") == 0
    assert [line[:10] for line in read_summary_lines(spark, output_dir)] == [
        "2030-01-01",
        "2030-01-02",
    ]
    assert Outputs(spark, output_dir).orders_clean.read().count() == 2
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/orders")
    assert_rows_equal(quarantine_df.select("reason"), [("incomplete_json",)])
    mtimes_before = get_file_mtimes(output_dir)
    assert run("arrivals") == 0
    assert get_file_mtimes(output_dir) == mtimes_before


def test_regular_order_files_are_not_treated_as_resends(run, output_dir):
    assert run("run", "daily_sales_rerun_append") == 1
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("reason", ['"a, ""b"""', '5" nail', '"two,\nlines"'])
def test_reads_csv_records_with_missing_or_quoted_fields(spark, exports, reason):
    refunds_csv = f"order_id,amount,reason\nA,-1\n\nB,-2,{reason}\nC,-3\n"
    (exports / "refunds.csv").write_text(refunds_csv)
    (expected,) = next(csv.reader([reason]))
    assert_rows_equal(
        read_refunds(spark, str(exports)).select("order_id", "amount", "reason"),
        [("A", -1.0, None), ("B", -2.0, expected), ("C", -3.0, None)],
    )


def test_delivers_files_and_erases_accounts(spark, run, tmp_path, output_dir):
    assert run("deliver", "2030-01-03") == run("consolidate") == 0
    assert Path(output_dir, "daily_summary_2030-01-03.csv").read_text().count("\n") == 1
    spark.sql("SELECT 'c1' AS customer_id").write.parquet(str(tmp_path / "accounts"))
    assert main(["erase", str(tmp_path / "accounts"), "--output", output_dir]) == 0
    history_df = Outputs(spark, output_dir).orders_clean.read()
    assert_rows_equal(history_df.select("customer_id", "net_revenue"), [(None, 18.5)])


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("orders_2030-01-02.json", '[{"order_id": "cut'),
        ("orders_2030-01-02.json", ""),
        ("customers.csv", "customer_id;city;is_active\nc1;Pau;1\n"),
        ("refunds.csv", ""),
        ("refunds.csv", "order_id,amount\nA,-1,50\n"),
        ("refunds.csv", 'order_id,amount\n"two\nlines",-1\nA,-1,,50\n'),
    ],
)
def test_malformed_input_fails_before_writing(
    run, exports, output_dir, caplog, name, content
):
    (exports / name).write_text(content)
    assert run("consolidate", "2030-01-02") == 1
    assert name in caplog.text
    assert not Path(output_dir).exists()


def test_missing_order_file_fails_before_writing(run, output_dir, caplog):
    assert run("morning", "--run-date", "2030-01-02") == 1
    assert "2030-01-01" in caplog.text
    assert not Path(output_dir).exists()


def test_sql_command_fails_when_outputs_are_missing(spark, output_dir):
    assert (
        main(["sql", "SELECT count(*) FROM orders_clean", "--output", output_dir]) == 1
    )


@pytest.mark.parametrize(
    "words",
    [
        ("consolidate", "02/01/2030"),
        ("consolidate", "2030-01-03", "2030-01-02"),
        ("run", "nope"),
    ],
)
def test_rejects_invalid_arguments(run, words):
    with pytest.raises(SystemExit, match="2"):
        run(*words)


def test_jobs_are_listed_and_run_by_name(spark, small_dir, output_dir, capsys):
    assert main(["list"]) == 0
    assert "audit_source_constraints: Count breaches" in capsys.readouterr().out
    path_args = ["--input", small_dir, "--save", output_dir]
    assert main(["run", "audit_source_constraints", *path_args]) == 0
    assert spark.read.parquet(output_dir).count() == 8

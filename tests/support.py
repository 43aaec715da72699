"""Test helpers for building small input tables and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.sources.tables import SCHEMAS

DAY = date(2030, 1, 2)
# Force small inputs through the large-data code paths: skew join splitting and chunked sequences.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def item(qty, price, sku="s1"):
    return {
        "sku": sku,
        "qty": qty,
        "unit_price": None if price is None else Decimal(str(price)),
    }


def order(
    order_id, *items, customer="c1", channel="web", at=..., status="paid", day=DAY
):
    """Build an order feed row. `created_at` defaults to noon on the batch date."""
    return {
        "order_id": order_id,
        "customer_id": customer,
        "channel": channel,
        "created_at": f"{day} 12:00:00" if at is ... else at,
        "payment_status": status,
        "items": list(items),
        "batch_date": day,
    }


def make_feed(*orders):
    """Build an order feed, assigning `order_pos` in argument order."""
    return [{**row, "order_pos": position} for position, row in enumerate(orders)]


def customer(customer_id, city="Paris", is_active=True, **contact):
    return {"customer_id": customer_id, "city": city, "is_active": is_active, **contact}


def refund(refund_id, order_id, amount, at=f"{DAY} 20:00:00"):
    return {
        "refund_id": refund_id,
        "order_id": order_id,
        "amount": None if amount is None else Decimal(str(amount)),
        "created_at": at and datetime.fromisoformat(at),
    }


def add_parquet_file(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **rows):
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        add_parquet_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table_name)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows_equal(actual, expected):
    """Assert that rows match regardless of order, comparing floats with a small tolerance."""
    actual = _sort_rows(actual.collect() if hasattr(actual, "collect") else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [
                pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
                for v in expected_row
            ]
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


def get_file_mtimes(directory):
    """Map each file under `directory` to its mtime, for checking that nothing was written."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    _apply_conf(spark, settings)
    try:
        yield
    finally:
        _apply_conf(spark, original_settings)


def _apply_conf(spark, settings):
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(owner, method, when=lambda *args: True):
    """Patch a method to raise `SimulatedCrash` if `when` matches, and assert the block raises it."""
    original = getattr(owner, method)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, maybe_crash)
        yield


def _sort_rows(rows):
    def sort_key(row):
        non_float_values = [value for value in row if type(value) is not float]
        return repr(non_float_values), [
            f"{value + 1e-9:.6f}" for value in row if type(value) is float
        ]

    normalized_rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    return sorted(normalized_rows, key=sort_key)

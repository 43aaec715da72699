"""Read and validate all consolidation inputs before any output is written.

An input directory holds either the Parquet tables `order_feed`, `customers` and `refunds`, or the
shop's raw exports: `orders_YYYY-MM-DD.json`, `customers.csv` and `refunds.csv`. Corrected daily
files are read from the `order_resends` table, or from raw files in a subdirectory of that name.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import collect_distinct_days, filter_by_days
from tillbook.errors import MalformedInputError, MissingInputError
from tillbook.functions.paths import ORDER_FILE_PATTERN
from tillbook.schemas import CUSTOMERS, ORDER_FEED, REFUNDS
from tillbook.sources.csv_exports import read_csv, typed_customers, typed_refunds
from tillbook.sources.order_json import (
    order_rows,
    parse_order_files,
    filter_readable_files,
)
from tillbook.sources.tables import TableReader
from tillbook.storage import files
from tillbook.storage.tables import create_empty_df
from tillbook.storage.workspace import materialize


@dataclass(frozen=True)
class Inputs:
    """Order batches for `days`, plus all customers and refunds. A batch may be empty.

    `chosen` is true when `days` is a selection of the delivered days, in which case most refunds
    belong to orders outside these batches.
    """

    days: list[date]
    orders: DataFrame
    customers: DataFrame
    refunds: DataFrame
    chosen: bool = False

    def only(self, days: Collection[date]) -> "Inputs":
        """Return a copy with the orders filtered to `days`."""
        return replace(
            self,
            days=sorted(days),
            orders=filter_by_days(self.orders, days),
            chosen=True,
        )


def read_inputs(
    spark: SparkSession,
    input_dir: str,
    days: Collection[date] | None = None,
    *,
    except_days: Collection[date] = (),
    skip_missing_days: bool = False,
    orders_table: str = "order_feed",
) -> Inputs:
    """Read the inputs for `days`, defaulting to all delivered days not in `except_days`.

    Raises an `InputError` if an input is missing or a raw export cannot be parsed.
    """
    customers = read_customers(spark, input_dir)
    refunds = read_refunds(spark, input_dir)
    tables = TableReader(spark, input_dir)
    is_order_feed = orders_table == "order_feed"
    if orders_table in tables:
        orders = (
            tables[orders_table]
            if days is None
            else filter_by_days(tables[orders_table], days)
        )
        delivered_days = collect_distinct_days(orders)
        if days is None and except_days:
            delivered_days = sorted(set(delivered_days) - set(except_days))
            orders = filter_by_days(orders, delivered_days)
    else:
        orders_dir = input_dir if is_order_feed else f"{input_dir}/{orders_table}"
        file_names = _order_file_names(spark, orders_dir)
        if days is not None:
            file_names &= {_order_file_name(day) for day in days}
        else:
            file_names -= {_order_file_name(day) for day in except_days}
        delivered_days, orders = _read_order_files(spark, orders_dir, file_names)
    missing_days = sorted(set(days or ()) - set(delivered_days))
    if missing_days and not skip_missing_days:
        raise MissingInputError(
            f"No orders in {input_dir} for {', '.join(map(str, missing_days))}"
        )
    is_subset = days is not None or bool(except_days) or not is_order_feed
    return Inputs(delivered_days, orders, customers, refunds, is_subset)


def read_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the current customers from the Parquet table, falling back to the CSV export."""
    tables = TableReader(spark, input_dir)
    if "customers" in tables:
        return tables["customers"]
    path = _export_path(spark, input_dir, "customers")
    required_cols = ["customer_id", "city", "is_active"]
    return typed_customers(read_csv(spark, path, CUSTOMERS.names, required_cols))


def read_refunds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the full refund history from the Parquet table, falling back to the CSV export."""
    tables = TableReader(spark, input_dir)
    if "refunds" in tables:
        return tables["refunds"]
    path = _export_path(spark, input_dir, "refunds")
    return typed_refunds(read_csv(spark, path, REFUNDS.names, ["order_id", "amount"]))


def as_text_files(wholetext_df: DataFrame) -> DataFrame:
    """Select `path` and `content` from files read with the text source's `wholetext` option."""
    return wholetext_df.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def _export_path(spark: SparkSession, input_dir: str, name: str) -> str:
    path = f"{input_dir}/{name}.csv"
    if not files.exists(spark, path):
        raise MissingInputError(
            f"There is neither {name}.parquet nor {name}.csv in {input_dir}"
        )
    return path


def _order_file_names(spark: SparkSession, input_dir: str) -> set[str]:
    file_names = {
        n
        for n in files.list_visible_names(spark, input_dir)
        if re.fullmatch(ORDER_FILE_PATTERN, n)
    }
    if not file_names:
        raise MissingInputError(
            f"There is neither an order table nor an order file in {input_dir}"
        )
    return file_names


def _read_order_files(
    spark: SparkSession, input_dir: str, file_names: set[str]
) -> tuple[list[date], DataFrame]:
    if not file_names:
        return [], create_empty_df(spark, ORDER_FEED)
    wholetext_df = spark.read.text(
        [f"{input_dir}/{name}" for name in sorted(file_names)], wholetext=True
    )
    parsed_files = materialize(parse_order_files(as_text_files(wholetext_df)))
    readable_days = collect_distinct_days(filter_readable_files(parsed_files))
    if unreadable_files := sorted(
        file_names - {_order_file_name(day) for day in readable_days}
    ):
        raise MalformedInputError(
            f"Unreadable in {input_dir}: {', '.join(unreadable_files)}"
        )
    return readable_days, order_rows(parsed_files).drop("path")


def _order_file_name(day: date) -> str:
    return f"orders_{day.isoformat()}.json"

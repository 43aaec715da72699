"""Ingest raw files and SQL dumps into typed tables, quarantining malformed input.

Every load is a full refresh: it reads all collected files and overwrites its table and quarantine.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.days import collect_distinct_days
from tillbook.functions.baskets import basket_value, item_count
from tillbook.functions.money import cast_decimals_to_double, zero_if_null
from tillbook.functions.times import parse_iso_timestamp
from tillbook.plans.consolidation import publish
from tillbook.plans.outputs import Outputs
from tillbook.schemas import LONG, CUSTOMERS, ORDER_HEADER, REFUNDS
from tillbook.sources import csv_exports, order_json, sql_dump
from tillbook.sources.inputs import Inputs
from tillbook.sources.tables import TableReader
from tillbook.storage.tables import DatePartitionedTable
from tillbook.storage.workspace import cached, resolve_output_dir, run_concurrently


def load_order_files(order_files: DataFrame, output_dir: str) -> DataFrame:
    """Load readable order files into a date-partitioned table and return it. Items stay nested."""
    spark = order_files.sparkSession
    with cached(order_json.parse_order_files(order_files)) as parsed_files:
        orders = order_json.order_rows(parsed_files)
        table = DatePartitionedTable(spark, f"{output_dir}/orders", orders.schema)
        run_concurrently(
            spark,
            lambda: table.replace(orders, table.days()),
            lambda: _quarantine_orders(parsed_files, output_dir),
        )
    return table.read()


def load_customer_files(customer_files: DataFrame, output_dir: str) -> DataFrame:
    """Load customer CSV exports into a typed table and return it."""
    return _load_csv(
        customer_files, CUSTOMERS, csv_exports.typed_customers, output_dir, "customers"
    )


def load_refund_files(refund_files: DataFrame, output_dir: str) -> DataFrame:
    """Load refund CSV exports into a typed table and return it."""
    return _load_csv(
        refund_files, REFUNDS, csv_exports.typed_refunds, output_dir, "refunds"
    )


def scan_orders_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON order files and return each order with its file position and basket summary."""
    order_files = TableReader(spark, data_dir)["order_files"]
    orders = load_order_files(order_files, resolve_output_dir(spark, output_dir))
    return orders.withColumn("created_at", parse_iso_timestamp("created_at")).select(
        "path",
        "order_pos",
        "batch_date",
        *ORDER_HEADER.names,
        item_count().alias("item_count"),
        F.concat_ws("|", "items.sku").alias("skus"),
        _total_units_including_oversized().alias("units"),
        _total_value_including_oversized().alias("basket_value"),
    )


def scan_customers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the customer exports by header name, regardless of column order or quoting."""
    customer_files = TableReader(spark, data_dir)["customer_files"]
    return load_customer_files(customer_files, resolve_output_dir(spark, output_dir))


def scan_refunds_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the refund exports by header name, with exact amounts and wall-clock timestamps."""
    refund_files = TableReader(spark, data_dir)["refund_files"]
    return cast_decimals_to_double(
        load_refund_files(refund_files, resolve_output_dir(spark, output_dir))
    )


def dump_load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customers from SQL dumps without restoring them to a database."""
    lines = TableReader(spark, data_dir)["dump_lines"]
    resolved_dir = resolve_output_dir(spark, output_dir)
    customers = sql_dump.dump_customers(lines)
    return _write_with_quarantine(
        customers, sql_dump.find_malformed_tuples(lines), resolved_dir, "dump_customers"
    )


def dump_load_refunds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load refunds from SQL dumps without restoring them to a database."""
    lines = TableReader(spark, data_dir)["dump_lines"]
    resolved_dir = resolve_output_dir(spark, output_dir)
    refunds = sql_dump.dump_refunds(lines)
    return cast_decimals_to_double(
        _write_with_quarantine(
            refunds, sql_dump.find_malformed_tuples(lines), resolved_dir, "dump_refunds"
        )
    )


def daily_sales_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the raw files from all branch directories and return the summary history.

    Order files with the same date form one batch, ordered by path and then position in the file.
    """
    reader = TableReader(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    customer_files = reader["customer_files"]
    refund_files = reader["refund_files"]
    with cached(order_json.parse_order_files(reader["order_files"])) as parsed_files:
        days, customers, refunds, _ = run_concurrently(
            spark,
            lambda: collect_distinct_days(
                order_json.filter_readable_files(parsed_files)
            ),
            lambda: load_customer_files(customer_files, outputs.folder),
            lambda: load_refund_files(refund_files, outputs.folder),
            lambda: _quarantine_orders(parsed_files, outputs.folder),
        )
        orders = order_json.order_rows(parsed_files)
        orders = orders.withColumn("order_pos", F.struct("path", "order_pos"))
        publish(Inputs(days, orders, customers, refunds), outputs)
    return cast_decimals_to_double(outputs.daily_city_sales.read())


def _total_units_including_oversized() -> Column:
    """Sum the item quantities in a parsed basket, returning null on 64-bit overflow."""
    sum_type = "decimal(38, 0)"

    def add_quantity(acc: Column, item: Column) -> Column:
        qty_str = F.coalesce(
            item["oversized"]["qty"], item["qty"].cast("string"), F.lit("0")
        )
        return F.try_add(acc, qty_str.try_cast(sum_type))

    items = F.coalesce("items", F.array())
    return F.aggregate(items, F.lit(0).cast(sum_type), add_quantity).try_cast(LONG)


def _total_value_including_oversized() -> Column:
    """Sum a parsed basket's value as a double, including oversized items excluded from revenue."""

    def add_item_value(acc: Column, item: Column) -> Column:
        price = F.round(item["unit_price"].cast("double"), 2)
        return acc + zero_if_null(item["qty"].cast("double") * price)

    base_value = basket_value().cast("double")
    return F.aggregate(
        F.coalesce("items.oversized", F.array()), base_value, add_item_value
    )


def _load_csv(
    csv_files: DataFrame,
    schema: StructType,
    cast_columns: Callable[[DataFrame], DataFrame],
    output_dir: str,
    table_name: str,
) -> DataFrame:
    with cached(csv_exports.parse_csv_files(csv_files, schema.names)) as records:
        valid_df = cast_columns(csv_exports.filter_valid_records(records))
        return _write_with_quarantine(
            valid_df, csv_exports.get_malformed_records(records), output_dir, table_name
        )


def _write_with_quarantine(
    valid_df: DataFrame, malformed_df: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    spark = valid_df.sparkSession
    path = f"{output_dir}/{table_name}"
    run_concurrently(
        spark,
        lambda: valid_df.write.parquet(path, "overwrite"),
        lambda: _quarantine(malformed_df, output_dir, table_name),
    )
    return spark.read.schema(valid_df.schema).parquet(path)


def _quarantine_orders(parsed_files: DataFrame, output_dir: str) -> None:
    oversized_items = order_json.find_oversized_items(
        order_json.order_rows(parsed_files)
    )
    _quarantine(order_json.get_unreadable_files(parsed_files), output_dir, "orders")
    _quarantine(oversized_items, output_dir, "order_items")


def _quarantine(df: DataFrame, output_dir: str, table_name: str) -> None:
    df.write.parquet(f"{output_dir}/quarantine/{table_name}", "overwrite")

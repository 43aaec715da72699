"""Trace views showing the output of each filter and business rule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import get_batch_date_bounds, parse_day
from tillbook.errors import MissingInputError
from tillbook.functions.baskets import item_count
from tillbook.functions.money import cast_decimals_to_double
from tillbook.functions.paths import order_file_date
from tillbook.operators import cleaning
from tillbook.operators.cleaning import FEED_POSITION
from tillbook.operators.revenue import enrich_order_lines
from tillbook.plans.consolidation import get_batch_date
from tillbook.sources import order_json, sql_dump
from tillbook.sources.tables import TableReader

_LINE_KEY = (*FEED_POSITION, "item_pos")


def scan_orders_for_date(
    spark: SparkSession, data_dir: str, day: date | str | None = None
) -> DataFrame:
    """Read the orders from the JSON files for `day`, which defaults to the latest batch date.

    Files are filtered by name before parsing. Raises `MissingInputError` if `day` has no file.
    """
    order_files = TableReader(spark, data_dir)["order_files"].withColumn(
        "batch_date", order_file_date("path")
    )
    batch_files = _filter_by_batch_date(
        order_files, None if day is None else parse_day(day)
    )
    return _select_order_headers(
        order_json.order_rows(order_json.parse_order_files(batch_files))
    )


def scan_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer, refund and malformed tuple lines in each SQL dump."""
    lines = TableReader(spark, data_dir)["dump_lines"]

    def label_rows(df: DataFrame, kind: str) -> DataFrame:
        return df.select("path", F.lit(kind).alias("kind"))

    return (
        label_rows(sql_dump.dump_customers(lines), "customer")
        .union(label_rows(sql_dump.dump_refunds(lines), "refund"))
        .union(label_rows(sql_dump.find_malformed_tuples(lines), "broken"))
        .groupBy("path", "kind")
        .agg(F.count("*").alias("line_count"))
    )


def select_previous_day(
    spark: SparkSession, data_dir: str, run_date: date | str | None = None
) -> DataFrame:
    """Return the order batch for the day before `run_date`, or the latest batch by default.

    Like the daily run, this fails if the day before `run_date` has no file.
    """
    batch_date = None if run_date is None else get_batch_date(run_date)
    return _select_order_headers(
        _filter_by_batch_date(_read_order_feed(spark, data_dir), batch_date)
    )


def filter_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer rows that are flagged as active."""
    return cleaning.active_customers(TableReader(spark, data_dir)["customers"])


def project_customer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's ID and city, the only columns the consolidation needs."""
    return cleaning.get_customer_cities(TableReader(spark, data_dir)["customers"])


def filter_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows whose payment status is exactly `paid`."""
    return _select_order_headers(
        cleaning.paid_orders(_read_order_feed(spark, data_dir))
    )


def dedup_orders_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paid orders within each daily file, keeping the first occurrence."""
    return cleaning.deduplicate_paid_orders(
        _select_order_headers(_read_order_feed(spark, data_dir))
    )


def flatten_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the order feed into one row per item, including the order-level columns."""
    return cast_decimals_to_double(
        cleaning.explode_order_lines(_read_order_feed(spark, data_dir))
    )


def filter_paid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all paid order lines, regardless of price."""
    return cast_decimals_to_double(
        cleaning.explode_order_lines(
            cleaning.paid_orders(_read_order_feed(spark, data_dir))
        )
    )


def filter_accepted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid order lines with a non-negative unit price."""
    return cast_decimals_to_double(
        cleaning.get_accepted_lines(_read_order_feed(spark, data_dir))
    )


def filter_rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid order lines with a negative unit price."""
    return cast_decimals_to_double(
        cleaning.rejected_lines(_read_order_feed(spark, data_dir))
    )


def enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customers' accepted lines, enriched with order columns, city and line total."""
    tables = TableReader(spark, data_dir)
    lines = enrich_order_lines(tables["order_feed"], tables["customers"])
    header_cols = ("order_id", "customer_id", "channel", "created_at")
    return cast_decimals_to_double(
        lines.select(
            *_LINE_KEY, *header_cols, "sku", "qty", "unit_price", "city", "line_total"
        )
    )


def join_items_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accepted lines to active customers. Duplicate customer rows produce duplicate lines."""
    return enriched_order_lines(spark, data_dir).select(
        *_LINE_KEY, "customer_id", "city"
    )


def calc_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line total (quantity times unit price) for each enriched order line."""
    lines = enriched_order_lines(spark, data_dir)
    return lines.select(*_LINE_KEY, "qty", "unit_price", "line_total")


def _read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir)["order_feed"]


def _select_order_headers(orders: DataFrame) -> DataFrame:
    return orders.withColumn("item_count", item_count()).drop("items")


def _filter_by_batch_date(df: DataFrame, day: date | None) -> DataFrame:
    batch_df = df.filter(F.col("batch_date") == (day or get_batch_date_bounds(df).last))
    if day and batch_df.isEmpty():
        raise MissingInputError(f"There is no order file for {day}")
    return batch_df

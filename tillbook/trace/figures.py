"""Trace views for the individual metrics of the order history and the daily summary."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators import revenue
from tillbook.operators.cleaning import ORDER_KEY
from tillbook.operators.revenue import (
    ORDER_ATTRIBUTES,
    PUBLISHED_COLUMN_NAMES,
    SUMMARY_KEY,
)
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import materialize

_SUMMARY_KEY = ("batch_date", *SUMMARY_KEY)


def agg_order_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's gross revenue, the sum of its line totals."""
    return cast_decimals_to_double(
        _compute_order_totals(spark, data_dir).select(*ORDER_KEY, "gross_revenue")
    )


def agg_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold per order (total quantity, not line count)."""
    return _compute_order_totals(spark, data_dir).select(*ORDER_KEY, "items_sold")


def agg_order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first non-null customer, channel, city and timestamp."""
    return _compute_order_totals(spark, data_dir).select(*ORDER_KEY, *ORDER_ATTRIBUTES)


def calc_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's reporting date, derived from `created_at` rather than `batch_date`."""
    return _compute_order_totals(spark, data_dir).select(
        *ORDER_KEY, "created_at", "date"
    )


def distinct_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order IDs included in the order history."""
    return _compute_order_totals(spark, data_dir).select("order_id").distinct()


def semi_join_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refunds for orders included in the order history."""
    refunds = TableReader(spark, data_dir)["refunds"]
    order_ids = materialize(_compute_order_totals(spark, data_dir).select("order_id"))
    return cast_decimals_to_double(revenue.filter_refunds_by_orders(refunds, order_ids))


def agg_order_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund count and signed refund total per order ID."""
    return cast_decimals_to_double(
        revenue.refund_totals(TableReader(spark, data_dir)["refunds"])
    )


def join_order_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their refund totals, leaving nulls for orders without refunds."""
    refunds = TableReader(spark, data_dir)["refunds"]
    joined = revenue.with_refund_totals(_compute_order_totals(spark, data_dir), refunds)
    return cast_decimals_to_double(
        joined.select(*ORDER_KEY, "refund_rows", "refunds_amount")
    )


def fill_missing_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's refund amount, defaulting to 0 for orders without refunds."""
    return cast_decimals_to_double(
        _orders(spark, data_dir).select(*ORDER_KEY, "refunds_amount")
    )


def calc_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's gross revenue, refunds and net revenue (their sum, possibly negative)."""
    measures = ("gross_revenue", "refunds_amount", "net_revenue")
    return cast_decimals_to_double(
        _orders(spark, data_dir).select(*ORDER_KEY, *measures)
    )


def join_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's net revenue and units sold.

    Both come from the same aggregation, so no join is needed.
    """
    return cast_decimals_to_double(
        _orders(spark, data_dir).select(*ORDER_KEY, "net_revenue", "items_sold")
    )


def stage_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order history without writing it."""
    return cast_decimals_to_double(_orders(spark, data_dir))


def stage_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary without writing it."""
    return cast_decimals_to_double(revenue.daily_summary(_orders(spark, data_dir)))


def agg_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per summary row."""
    return stage_daily_summary(spark, data_dir).select(*_SUMMARY_KEY, "orders_count")


def agg_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct customer count per summary row. It is not additive across rows."""
    return stage_daily_summary(spark, data_dir).select(
        *_SUMMARY_KEY, "unique_customers"
    )


def rename_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's additive measures with their published column names."""
    return stage_daily_summary(spark, data_dir).select(
        *_SUMMARY_KEY, *PUBLISHED_COLUMN_NAMES.values()
    )


def agg_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary's additive measures with order history column names, for comparison."""
    return rename_metrics(spark, data_dir).toDF(*_SUMMARY_KEY, *PUBLISHED_COLUMN_NAMES)


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary in the sort order of the exported files."""
    return stage_daily_summary(spark, data_dir).orderBy(*_SUMMARY_KEY)


def _compute_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return revenue.compute_order_totals(tables["order_feed"], tables["customers"])


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return revenue.compute_order_revenue(
        tables["order_feed"], tables["customers"], tables["refunds"]
    )

"""Load the two history tables and validate them with SQL queries."""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.revenue import daily_summary, compute_order_revenue
from tillbook.plans.outputs import Outputs
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import materialize

# Temp views are session-scoped, so threads with different outputs must serialize access.
_TEMP_VIEW_LOCK = threading.Lock()

_ORDER_HISTORY_COUNT_SQL = """
    SELECT coalesce(sum(copies), 0) AS history_rows,
           count(*) AS distinct_batch_orders,
           count(DISTINCT order_id) AS distinct_orders
    FROM (SELECT order_id, count(*) AS copies FROM orders_clean GROUP BY batch_date, order_id)
"""
_LATEST_SUMMARY_ROWS_SQL = """
    SELECT * FROM daily_city_sales ORDER BY date DESC, city, channel, batch_date LIMIT :rows
"""


def append_orders(
    reader: TableReader, outputs: Outputs, feed_names: Sequence[str] = ("order_feed",)
) -> None:
    """Append one batch per daily file of each feed, writing only to `orders_clean`."""
    order_dfs = [_orders(reader, feed_name) for feed_name in feed_names]
    outputs.order_updates.recover()
    for orders in order_dfs:
        outputs.orders_clean.append(orders)


def append_summaries(reader: TableReader, outputs: Outputs) -> None:
    """Append one summary batch per daily file, writing only to `daily_city_sales`."""
    outputs.daily_city_sales.append(
        materialize(daily_summary(_orders(reader, "order_feed")))
    )


def query_history(outputs: Outputs, statement: str, **parameters: object) -> DataFrame:
    """Run a SQL statement against the stored `orders_clean` and `daily_city_sales` tables."""
    with _TEMP_VIEW_LOCK:
        outputs.register_views()
        return outputs.spark.sql(statement, args=parameters)


def order_history_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each order's gross, refunded and net revenue to the history and return the table."""
    outputs = Outputs(spark, output_dir)
    append_orders(TableReader(spark, data_dir), outputs)
    return cast_decimals_to_double(outputs.orders_clean.read())


def history_order_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed, then the resends, and count total and distinct orders to show duplicates."""
    outputs = Outputs(spark, output_dir)
    append_orders(
        TableReader(spark, data_dir), outputs, ["order_feed", "order_resends"]
    )
    return query_history(outputs, _ORDER_HISTORY_COUNT_SQL)


def history_latest_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Append the feed's summary to the history and return the latest `limit` rows by date."""
    outputs = Outputs(spark, output_dir)
    append_summaries(TableReader(spark, data_dir), outputs)
    return cast_decimals_to_double(
        query_history(outputs, _LATEST_SUMMARY_ROWS_SQL, rows=limit)
    )


def _orders(reader: TableReader, feed_name: str) -> DataFrame:
    return compute_order_revenue(
        reader[feed_name], reader["customers"], reader["refunds"]
    )

"""Incremental tables maintained from the order stream."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.baskets import (
    basket_units,
    basket_value,
    is_accepted,
    is_rejected,
    item_count,
)
from tillbook.functions.money import cast_decimals_to_double, safe_divide, total
from tillbook.functions.times import truncate_to_hour, parse_iso_timestamp
from tillbook.operators.cleaning import (
    FEED_POSITION,
    get_active_accounts,
    filter_billable_orders,
    drop_null_order_ids,
    paid_orders,
)
from tillbook.operators.joins import hash_lookup_join
from tillbook.schemas import LONG
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import resolve_output_dir
from tillbook.streaming.journal import JournalRows
from tillbook.streaming.running_tables import MaterializedView, IncrementalTable

SETTLED_STATUSES = ("paid", "cancelled")


def upsert_first_paid_orders(orders: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each order's first paid row by feed position, regardless of arrival order."""

    def aggregate(df: DataFrame) -> DataFrame:
        value_cols = ("customer_id", "channel", "created_at", "item_count")
        first_row = F.min(F.struct(*FEED_POSITION, *value_cols))
        return (
            df.groupBy("order_id")
            .agg(first_row.alias("first"), total("paid_copies").alias("paid_copies"))
            .select("order_id", "first.*", "paid_copies")
        )

    paid_df = drop_null_order_ids(paid_orders(orders)).select(
        "order_id",
        *FEED_POSITION,
        "customer_id",
        "channel",
        parse_iso_timestamp("created_at").alias("created_at"),
        item_count().alias("item_count"),
        F.lit(1).cast(LONG).alias("paid_copies"),
    )
    table = IncrementalTable(
        f"{output_dir}/first_paid_orders", ["order_id"], aggregate, F.col("batch_date")
    )
    return table.absorb(paid_df).read().drop("week")


def update_hourly_sales(
    orders: DataFrame, customers: DataFrame, output_dir: str
) -> DataFrame:
    """Update sales totals by hour, city and channel. Late rows update their event-time hour.

    Customers are joined after journaling, where skewed join keys can be detected and split.
    """
    key_cols = ["hour_start", "city", "channel"]
    measures = ["order_rows", "items_sold", "gross"]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *[total(name).alias(name) for name in measures]
        )

    def join_customer_city(journal_rows: JournalRows) -> DataFrame:
        accounts = get_active_accounts(customers).dropna(subset="city")
        return hash_lookup_join(journal_rows.new, accounts, ["customer_id"])

    sales = filter_billable_orders(orders).select(
        "customer_id",
        truncate_to_hour(parse_iso_timestamp("created_at")).alias("hour_start"),
        "channel",
        F.lit(1).cast(LONG).alias("order_rows"),
        basket_units(is_accepted).alias("items_sold"),
        basket_value(is_accepted).alias("gross"),
    )
    table = IncrementalTable(
        f"{output_dir}/hourly_city_sales", key_cols, aggregate, F.col("hour_start")
    )
    updated_table = table.absorb(
        sales.dropna(subset=["hour_start", "channel"]), join_customer_city
    )
    return updated_table.read().drop("week")


def update_reject_alerts(
    orders: DataFrame,
    output_dir: str,
    min_rejected_lines: int = 3,
    threshold_percent: int = 5,
) -> DataFrame:
    """Update line counts per sliding window and return the windows that trigger an alert.

    Windows are six hours long and slide every two hours.
    """
    key_cols = ["window_start", "window_end"]
    measures = ["line_count", "rejected_lines"]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *[total(name).alias(name) for name in measures]
        )

    def assign_windows(journal_rows: JournalRows) -> DataFrame:
        windows = journal_rows.new.select(
            F.window("created_at", "6 hours", "2 hours"), *measures
        )
        return windows.select("window.start", "window.end", *measures).toDF(
            *key_cols, *measures
        )

    def filter_alerts(windows: DataFrame) -> DataFrame:
        return (
            windows.filter(F.col("rejected_lines") >= min_rejected_lines)
            .filter(
                F.col("rejected_lines") * 100 > F.col("line_count") * threshold_percent
            )
            .withColumn("reject_rate", safe_divide("rejected_lines", "line_count"))
        )

    line_counts = paid_orders(orders).select(
        parse_iso_timestamp("created_at").alias("created_at"),
        item_count().alias("line_count"),
        item_count(is_rejected).alias("rejected_lines"),
    )
    table = IncrementalTable(
        f"{output_dir}/reject_windows", key_cols, aggregate, F.col("window_start")
    )
    window_counts = table.absorb(
        line_counts.dropna(subset="created_at"), assign_windows
    )
    rule = f"{min_rejected_lines} lines and over {threshold_percent}%"
    return MaterializedView(window_counts, f"{output_dir}/reject_alerts").renew(
        filter_alerts, rule
    )


def update_overdue_orders(
    orders: DataFrame, output_dir: str, days_to_settle: int = 2
) -> DataFrame:
    """Track when each order was first pending and first settled, and return the overdue orders.

    The current date is the latest batch date seen. Rows that only advance it share a null key.
    Orders are partitioned by the week they became pending, so a refresh reads only the partitions
    with new rows or with deadlines that have just passed.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            F.max("last_batch").alias("last_batch"),
            F.min("pending_since").alias("pending_since"),
            F.min("settlement").alias("settlement"),
        )

    status = F.col("payment_status")
    batch_date = F.col("batch_date")
    is_pending = status == "pending"
    is_settled = status.isin(*SETTLED_STATUSES)
    status_updates = orders.select(
        F.when(is_pending | is_settled, F.col("order_id")).alias("order_id"),
        batch_date.alias("last_batch"),
        F.when(is_pending, batch_date).alias("pending_since"),
        F.when(is_settled, F.struct(*FEED_POSITION, status)).alias("settlement"),
    )
    partition_date = F.coalesce("pending_since", "settlement.batch_date")
    states = IncrementalTable(
        f"{output_dir}/payment_states", ["order_id"], aggregate, partition_date
    ).absorb(status_updates)
    view = MaterializedView(states, f"{output_dir}/overdue_orders")
    previous_date = date.fromisoformat(view.notes.get("today", date.min.isoformat()))
    latest_date = states.read(view.changed_weeks).agg(F.max("last_batch")).first()[0]
    today = max(previous_date, latest_date or previous_date)
    grace_period = timedelta(days=days_to_settle)
    due_weeks = [
        week_start
        for week_start in states.days()
        if week_start + grace_period <= today
        and previous_date < min(today, week_start + timedelta(days=6) + grace_period)
    ]
    filter_overdue = partial(
        _filter_overdue_orders, days_to_settle=days_to_settle, today=today
    )
    return view.renew(
        filter_overdue, f"{days_to_settle} days", due_weeks, today=today.isoformat()
    )


def stream_order_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order stream, keeping the first paid row for each order."""
    orders = TableReader(spark, data_dir).stream("order_feed")
    return upsert_first_paid_orders(orders, resolve_output_dir(spark, output_dir))


def stream_hourly_city_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep hourly sales by city and channel up to date between the daily runs."""
    tables = TableReader(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    hourly_sales = update_hourly_sales(
        tables.stream("order_feed"), tables["customers"], resolved_dir
    )
    return cast_decimals_to_double(hourly_sales)


def stream_reject_rate_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the order stream for spikes in lines with negative prices."""
    orders = TableReader(spark, data_dir).stream("order_feed")
    return update_reject_alerts(orders, resolve_output_dir(spark, output_dir))


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track pending orders across batches and report those not settled within two days."""
    orders = TableReader(spark, data_dir).stream("order_feed")
    return update_overdue_orders(orders, resolve_output_dir(spark, output_dir))


def _filter_overdue_orders(
    states: DataFrame, days_to_settle: int, today: date
) -> DataFrame:
    deadlines = drop_null_order_ids(states).select(
        "order_id",
        "pending_since",
        F.date_add("pending_since", days_to_settle).alias("deadline"),
        F.col("settlement.batch_date").alias("settled_on"),
        F.col("settlement.payment_status").alias("settled_as"),
        "week",
    )
    is_unsettled_or_late = F.col("settled_on").isNull() | (
        F.col("settled_on") > F.col("deadline")
    )
    return deadlines.filter(
        (F.col("deadline") <= today.isoformat()) & is_unsettled_or_late
    )

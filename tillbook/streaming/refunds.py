"""Incremental tables maintained from the refund stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.functions.times import truncate_to_day, parse_iso_timestamp
from tillbook.operators.cleaning import FEED_POSITION, drop_null_order_ids, paid_orders
from tillbook.operators.joins import lookup_join, semi_join, get_column_bounds
from tillbook.schemas import LONG, MONEY
from tillbook.sources.tables import TableReader
from tillbook.storage.run_log import RunLog
from tillbook.storage.workspace import resolve_output_dir, run_concurrently
from tillbook.streaming.journal import JournalRows, ingest_stream
from tillbook.streaming.running_tables import IncrementalTable


def update_refund_totals(refunds: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each order's refund counts, total amount, and first and last refund timestamps."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            *[
                total(c).alias(c)
                for c in ("refund_rows", "distinct_refunds", "refunds_amount")
            ],
            F.min("first_refund_at").alias("first_refund_at"),
            F.max("last_refund_at").alias("last_refund_at"),
        )

    def aggregate_by_refund_id(journal_rows: JournalRows) -> DataFrame:
        """Count a refund ID as distinct only when first seen, to avoid storing IDs per order."""
        key_cols = ["order_id", "refund_id"]
        in_key_range = F.col("order_id").between(
            *get_column_bounds(journal_rows.new, "order_id")
        )
        duplicate_keys = semi_join(
            journal_rows.earlier.filter(in_key_range).select(key_cols),
            journal_rows.new,
            key_cols,
        )
        seen_keys = duplicate_keys.distinct().withColumn("seen", F.lit(True))
        is_new_refund = F.col("refund_id").isNotNull() & F.col("seen").isNull()
        return (
            journal_rows.new.groupBy(*key_cols)
            .agg(
                F.count("*").alias("refund_rows"),
                total("amount").cast(MONEY).alias("refunds_amount"),
                F.min("created_at").alias("first_refund_at"),
                F.max("created_at").alias("last_refund_at"),
            )
            .join(seen_keys, key_cols, "left")
            .withColumn("distinct_refunds", is_new_refund.cast(LONG))
        )

    table = IncrementalTable(
        f"{output_dir}/refund_totals", ["order_id"], aggregate, F.col("first_refund_at")
    )
    return (
        table.absorb(
            drop_null_order_ids(refunds).drop("reason"), aggregate_by_refund_id
        )
        .read()
        .drop("week")
    )


def append_refund_matches(
    orders: DataFrame,
    refunds: DataFrame,
    output_dir: str,
    interval: timedelta = timedelta(days=7),
) -> DataFrame:
    """Join paid order rows to refunds issued up to `interval` later, and append the matches.

    Either side may arrive first. Each match is emitted once, by the first run that has both rows.
    """
    spark = orders.sparkSession
    path = f"{output_dir}/refund_matches"
    order_events = paid_orders(orders).select(
        "order_id",
        *FEED_POSITION,
        parse_iso_timestamp("created_at").alias("ordered_at"),
    )
    refund_events = refunds.dropna(subset=["order_id", "created_at"]).select(
        "order_id", "refund_id", "amount", F.col("created_at").alias("refunded_at")
    )
    run_log = RunLog(spark, f"{path}.stream/log")
    run_number = run_log.last().number + 1
    order_journal, refund_journal = run_concurrently(
        spark,
        lambda: ingest_stream(
            order_events.dropna(), f"{path}.stream/orders", run_number
        ),
        lambda: ingest_stream(refund_events, f"{path}.stream/refunds", run_number),
    )
    if run_number == 1:
        matches = _join_within_interval(order_journal.new, refund_journal.new, interval)
    else:
        matches = _find_new_matches(order_journal, refund_journal, interval)
    if run_number == 1 or not (
        order_journal.new.isEmpty() and refund_journal.new.isEmpty()
    ):
        # Each run overwrites its own partition, so retries are idempotent.
        matches.write.parquet(f"{path}/merge_number={run_number}", "overwrite")
        run_log.finish(run_log.begin())
    return spark.read.schema(matches.schema).parquet(path).select(matches.columns)


def stream_refund_totals_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each order's refund total so that readers need not aggregate the full history."""
    refunds = TableReader(spark, data_dir).stream("refunds")
    return cast_decimals_to_double(
        update_refund_totals(refunds, resolve_output_dir(spark, output_dir))
    )


def stream_order_refund_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and refund streams to report refunds issued within a week of a paid order."""
    tables = TableReader(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    matches = append_refund_matches(
        tables.stream("order_feed"), tables.stream("refunds"), resolved_dir
    )
    return cast_decimals_to_double(matches)


def _find_new_matches(
    orders: JournalRows, refunds: JournalRows, interval: timedelta
) -> DataFrame:
    """Join new orders to all refunds, and new refunds to earlier orders, pruning by time range."""
    min_ts, max_ts = get_column_bounds(orders.new, "ordered_at")
    candidate_refunds = refunds.all.filter(
        F.col("refunded_at").between(min_ts, max_ts + interval)
    )
    min_ts, max_ts = get_column_bounds(refunds.new, "refunded_at")
    candidate_orders = orders.earlier.filter(
        F.col("ordered_at").between(min_ts - interval, max_ts)
    )
    new_order_matches = _join_within_interval(orders.new, candidate_refunds, interval)
    return new_order_matches.union(
        _join_within_interval(candidate_orders, refunds.new, interval)
    )


def _join_within_interval(
    orders: DataFrame, refunds: DataFrame, interval: timedelta
) -> DataFrame:
    """Range join orders to refunds issued up to `interval` later, using time buckets.

    Buckets are longer than `interval`, so each refund only needs to be joined to two of them.
    """

    def get_time_bucket(timestamp_col: str) -> Column:
        return F.floor(
            F.unix_date(truncate_to_day(timestamp_col)) / (interval.days + 1)
        )

    ordered_at = F.col("ordered_at")
    refund_bucket = get_time_bucket("refunded_at")
    candidates = lookup_join(
        orders.withColumn("period", get_time_bucket("ordered_at")),
        refunds.withColumn(
            "period", F.explode(F.array(refund_bucket - 1, refund_bucket))
        ),
        on=["order_id", "period"],
    )
    return candidates.filter(
        F.col("refunded_at").between(ordered_at, ordered_at + interval)
    ).drop("period")

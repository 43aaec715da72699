"""Track quarantined line items in a ledger and reconcile them against corrected daily files.

A case is an (order_id, sku) pair with a negatively priced paid line. Either key may be null.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import collect_distinct_days, filter_by_days
from tillbook.functions.baskets import is_accepted, is_rejected
from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.operators.cleaning import explode_order_lines, paid_orders, rejected_lines
from tillbook.schemas import LONG, DATE, MONEY, STRING, columns
from tillbook.sources.tables import TableReader
from tillbook.storage.tables import DatePartitionedTable, conform_to_schema
from tillbook.storage.updates import TableUpdater
from tillbook.storage.workspace import materialize, resolve_output_dir

LEDGER_SCHEMA = columns(
    order_id=STRING,
    sku=STRING,
    first_batch=DATE,
    rejected_before=LONG,
    rejected_after=LONG,
    outcome=STRING,
    recovered_value=MONEY,
)
_CASE_KEY = ("order_id", "sku")


def reject_ledger(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    """Return the ledger table in `output_dir`, partitioned by each case's first rejection date."""
    return DatePartitionedTable(
        spark, f"{output_dir}/reject_ledger", LEDGER_SCHEMA, "first_batch"
    )


def initialize_ledger(ledger: DatePartitionedTable, feed: DataFrame) -> None:
    """Recreate the ledger with all of the feed's rejected lines as `open` cases."""
    cases = (
        rejected_lines(feed)
        .groupBy(*_CASE_KEY)
        .agg(
            F.min("batch_date").alias("first_batch"),
            F.count("*").alias("rejected_before"),
        )
        .withColumn("rejected_after", F.col("rejected_before"))
        .withColumns({"outcome": F.lit("open"), "recovered_value": F.lit(0)})
    )
    updater = TableUpdater(ledger)
    updater.recover()
    updater.create(cases)


def reconcile_ledger(
    ledger: DatePartitionedTable, feed: DataFrame, resends: DataFrame
) -> list[date]:
    """Reconcile the ledger with all corrected files so far and return the changed partition dates.

    A case is `new` if it is rejected only in a corrected file, `open` if any line is still
    rejected, `repriced` if it gained accepted lines, and `withdrawn` otherwise. Only the resent
    days are read from the feed. All metrics are recomputed, so reconciliation is idempotent.
    """
    updater = TableUpdater(ledger)
    updater.recover()
    existing_df = ledger.read()
    deltas = _signed_lines(resends, 1).union(
        _signed_lines(filter_by_days(feed, collect_distinct_days(resends)), -1)
    )
    rejected_before = F.col("rejected_before")
    rejected_after = F.col("rejected_after")
    outcome = (
        F.when(rejected_before == 0, "new")
        .when(rejected_after > 0, "open")
        .when(F.col("accepted") > 0, "repriced")
        .otherwise("withdrawn")
    )
    cases = (
        existing_df.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*_CASE_KEY)
        .agg(
            F.min("first_batch").alias("first_batch"),
            total(rejected_before).alias("rejected_before"),
            (total(rejected_before) + total("rejected")).alias("rejected_after"),
            total("accepted").alias("accepted"),
            total("value").alias("recovered_value"),
        )
        .filter(rejected_before + rejected_after > 0)
    )
    reconciled_df = materialize(
        conform_to_schema(cases.withColumn("outcome", outcome), LEDGER_SCHEMA)
    )
    changed_days = collect_distinct_days(
        reconciled_df.subtract(existing_df).union(existing_df.subtract(reconciled_df)),
        "first_batch",
    )
    if changed_days:
        updater.rewrite(
            filter_by_days(reconciled_df, changed_days, "first_batch"), changed_days
        )
    return changed_days


def rejected_items_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which quarantined lines are repriced, withdrawn or open, and the recovered value."""
    reader = TableReader(spark, data_dir)
    ledger = reject_ledger(spark, resolve_output_dir(spark, output_dir))
    feed = reader["order_feed"]
    resends = reader["order_resends"]
    initialize_ledger(ledger, feed)
    reconcile_ledger(ledger, feed, resends)
    return cast_decimals_to_double(ledger.read())


def _signed_lines(orders: DataFrame, sign: int) -> DataFrame:
    price = F.col("unit_price")
    return explode_order_lines(paid_orders(orders)).select(
        *_CASE_KEY,
        F.when(is_rejected(price), F.col("batch_date")).alias("first_batch"),
        F.when(is_rejected(price), sign).alias("rejected"),
        F.when(is_accepted(price), sign).alias("accepted"),
        F.when(is_accepted(price), F.col("qty") * price * sign).alias("value"),
    )

"""Erase customer accounts from stored tables, preserving daily order counts and revenue."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import collect_distinct_days
from tillbook.functions.money import cast_decimals_to_double, zero_if_null, total
from tillbook.operators.joins import lookup_join, semi_join
from tillbook.plans.customers import build_point_in_time_orders
from tillbook.plans.outputs import Outputs
from tillbook.schemas import CUSTOMER_SNAPSHOTS, MONEY
from tillbook.sources.tables import TableReader
from tillbook.storage.tables import DatePartitionedTable
from tillbook.storage.updates import TableUpdater
from tillbook.storage.workspace import materialize, resolve_output_dir, run_concurrently


def get_pii_tables(
    spark: SparkSession, output_dir: str
) -> dict[str, DatePartitionedTable]:
    """Return the tables in `output_dir` that are subject to erasure, keyed by name."""
    exports = DatePartitionedTable(
        spark, f"{output_dir}/customer_exports", CUSTOMER_SNAPSHOTS, "snapshot_date"
    )
    return {
        "customer_exports": exports,
        "orders_clean": Outputs(spark, output_dir).orders_clean,
    }


def erase_accounts(accounts: DataFrame, output_dir: str) -> dict[str, list[date]]:
    """Erase each `customer_id` in `accounts` and return the rewritten partition dates per table.

    Matching export rows are deleted, and matching orders are kept with a null `customer_id`.
    Partitions with no matches are untouched, so erasure is idempotent. Null ids never match.
    """
    spark = accounts.sparkSession
    ids_to_erase = materialize(
        accounts.select("customer_id", F.lit(True).alias("erased")).distinct()
    )

    def drop_customer_rows(df: DataFrame) -> DataFrame:
        return lookup_join(df, ids_to_erase, ["customer_id"], "left_anti")

    def nullify_customer_ids(df: DataFrame) -> DataFrame:
        masked_id = F.when(F.col("erased").isNull(), F.col("customer_id"))
        return lookup_join(df, ids_to_erase, ["customer_id"], "left").withColumn(
            "customer_id", masked_id
        )

    def erase_from_table(
        table: DatePartitionedTable, transform: Callable[[DataFrame], DataFrame]
    ) -> list[date]:
        updater = TableUpdater(table)
        updater.recover()
        if days := collect_distinct_days(
            semi_join(table.read(), ids_to_erase, ["customer_id"]), table.partition
        ):
            updater.rewrite(transform(table.read(days)), days)
        return days

    tables = get_pii_tables(spark, output_dir)
    transforms = {
        "customer_exports": drop_customer_rows,
        "orders_clean": nullify_customer_ids,
    }
    rewritten_days = run_concurrently(
        spark,
        *[
            partial(erase_from_table, tables[name], transform)
            for name, transform in transforms.items()
        ],
    )
    return dict(zip(transforms, rewritten_days))


def customer_erasure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write exports and orders, erase deleted accounts, and return before and after counts."""
    reader = TableReader(spark, data_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    snapshots = reader["customer_snapshots"]
    tables = get_pii_tables(spark, resolved_dir)
    deleted_accounts = snapshots.select("customer_id").subtract(
        reader["customers"].select("customer_id")
    )
    orders = build_point_in_time_orders(
        reader["order_feed"], snapshots, reader["refunds"]
    )

    def write_and_count(table_name: str, df: DataFrame) -> DataFrame:
        TableUpdater(tables[table_name]).recover()
        tables[table_name].replace(df, tables[table_name].days())
        counts = _compute_partition_counts(tables[table_name]).select(
            "stored_date", "rows", "ids"
        )
        return materialize(counts.toDF("stored_date", "rows_before", "ids_before"))

    def build_report(table_name: str, counts_before: DataFrame) -> DataFrame:
        return counts_before.join(
            _compute_partition_counts(tables[table_name]), "stored_date", "left"
        ).select(
            F.lit(table_name).alias("table_name"),
            "stored_date",
            "rows_before",
            (F.col("ids_before") - zero_if_null("ids")).alias("rows_erased"),
            zero_if_null("rows").alias("rows_after"),
            zero_if_null("customers").alias("customers_after"),
            F.col("net").alias("net_after"),
        )

    exports_before, orders_before = run_concurrently(
        spark,
        partial(write_and_count, "customer_exports", snapshots),
        partial(write_and_count, "orders_clean", orders),
    )
    erase_accounts(deleted_accounts, resolved_dir)
    report = build_report("customer_exports", exports_before).union(
        build_report("orders_clean", orders_before)
    )
    return cast_decimals_to_double(report)


def _compute_partition_counts(table: DatePartitionedTable) -> DataFrame:
    net_revenue = (
        total("net_revenue")
        if "net_revenue" in table.schema.names
        else F.lit(None).cast(MONEY)
    )
    return (
        table.read()
        .groupBy(F.col(table.partition).alias("stored_date"))
        .agg(
            F.count("*").alias("rows"),
            F.count("customer_id").alias("ids"),
            F.count_distinct("customer_id").alias("customers"),
            net_revenue.alias("net"),
        )
    )

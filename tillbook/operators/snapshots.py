"""Change data capture and history tracking from full customer snapshots.

After `deduplicate_snapshots`, a customer has at most one row per snapshot, so duplicate IDs in the
source cannot skew the windows and joins on `customer_id`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.days import day_array
from tillbook.functions import ColumnOrName, as_column
from tillbook.functions.money import total
from tillbook.operators.cleaning import first_rows

CUSTOMER_FIELDS = ("first_name", "last_name", "email", "city", "is_active")
VERSIONED_FIELDS = ("city", "is_active")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the first row per customer in each snapshot, dropping null customer IDs."""
    valid_rows = snapshots.filter(F.col("customer_id").isNotNull())
    return first_rows(valid_rows, ["customer_id", "snapshot_date"], ["row_pos"]).drop(
        "row_pos"
    )


def next_snapshot_date(day: ColumnOrName, snapshot_days: Sequence[date]) -> Column:
    """Return the earliest snapshot date after `day`, or null if there is none."""
    return F.array_min(F.filter(day_array(snapshot_days), lambda d: d > as_column(day)))


def snapshot_date_as_of(day: ColumnOrName, snapshot_days: Sequence[date]) -> Column:
    """Return the latest snapshot date on or before `day`, or null if there is none."""
    return F.array_max(
        F.filter(day_array(snapshot_days), lambda d: d <= as_column(day))
    )


def build_change_feed(records: DataFrame, snapshot_days: Sequence[date]) -> DataFrame:
    """Return the customers added, removed or changed between consecutive snapshots."""
    record = F.struct(*CUSTOMER_FIELDS)
    old = records.select(
        next_snapshot_date("snapshot_date", snapshot_days).alias("snapshot_date"),
        "customer_id",
        record.alias("old"),
    )
    new = records.select("snapshot_date", "customer_id", record.alias("new"))
    changed_fields = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in CUSTOMER_FIELDS
    ]
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old.join(new, ["snapshot_date", "customer_id"], "full")
        .filter(F.col("snapshot_date").isin(list(snapshot_days[1:])))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "snapshot_date",
            "customer_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            F.col("old.city").alias("old_city"),
            F.col("new.city").alias("new_city"),
            F.col("old.is_active").alias("old_active"),
            F.col("new.is_active").alias("new_active"),
        )
    )


def upserted_master(
    master: DataFrame, records: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Return the master table with newer snapshots upserted, as if applied in date order."""
    updates = records.withColumns(
        {"first_seen": F.col("snapshot_date"), "last_seen": F.col("snapshot_date")}
    )
    record = F.struct(*CUSTOMER_FIELDS)
    window = Window.partitionBy("customer_id").orderBy("last_seen")
    return (
        master.unionByName(updates, allowMissingColumns=True)
        .withColumn("revised", record != F.lag(record).over(window))
        .groupBy("customer_id")
        .agg(
            F.max_by(record, "last_seen").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            (total("revisions") + F.count_if("revised")).alias("revisions"),
        )
        .select("customer_id", "latest.*", "first_seen", "last_seen", "revisions")
        .withColumn("is_deleted", F.col("last_seen") < F.lit(max(snapshot_days)))
    )


def extended_versions(
    versions: DataFrame, records: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Return the SCD Type 2 version history with newer snapshots applied.

    Each incoming record is valid until the next snapshot, and each open version until the first
    new snapshot. Contiguous intervals with identical values are then merged into one version.
    """
    existing = versions.withColumn(
        "valid_to", F.coalesce("valid_to", F.lit(min(snapshot_days)))
    )
    incoming = records.select(
        "customer_id",
        *VERSIONED_FIELDS,
        F.col("snapshot_date").alias("valid_from"),
        next_snapshot_date("snapshot_date", snapshot_days).alias("valid_to"),
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    previous = F.lag(F.struct(*VERSIONED_FIELDS, F.col("valid_to").alias("day"))).over(
        window
    )
    is_same_version = previous.eqNullSafe(
        F.struct(*VERSIONED_FIELDS, F.col("valid_from").alias("day"))
    )
    return (
        existing.drop("version_no")
        .unionByName(incoming)
        .withColumn("opens", ~is_same_version)
        .withColumn("version_no", F.count_if("opens").over(window))
        .groupBy("customer_id", "version_no", *VERSIONED_FIELDS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )

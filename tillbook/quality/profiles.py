"""Constraint checks and column profiles of the input tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null, total
from tillbook.schemas import LONG, ORDER_HEADER
from tillbook.sources.tables import TableReader


def count_constraint_violations(
    df: DataFrame, table_name: str, primary_key: str, required_cols: Sequence[str]
) -> DataFrame:
    """Count not-null and uniqueness violations, returning one row per constraint.

    The primary key and `required_cols` must not be null. Every row after the first for a key
    counts as one uniqueness violation.
    """

    def build_check(rule_name: str, column_name: str, violations: Column) -> Column:
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.lit(rule_name).alias("rule"),
            violations.alias("violations"),
        )

    checks = [
        build_check("not_null", c, F.count("*") - F.count(c))
        for c in (primary_key, *required_cols)
    ]
    checks.append(
        build_check(
            "unique", primary_key, F.count(primary_key) - F.count_distinct(primary_key)
        )
    )
    results = df.agg(
        F.array(*checks).alias("rules"), F.count("*").alias("rows_checked")
    )
    return results.select(F.inline("rules"), "rows_checked")


def profile_columns(
    df: DataFrame, group_col: str, string_cols: Sequence[str]
) -> DataFrame:
    """Compute exact row, null and distinct counts, max length and mode per group and column."""
    is_not_null = F.col("value").isNotNull()
    mode_sort_key = F.when(is_not_null, F.struct(-F.col("count"), "value"))
    return (
        df.unpivot(group_col, list(string_cols), "column_name", "value")
        .groupBy(group_col, "column_name", "value")
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            total("count").alias("row_count"),
            total("count", ~is_not_null).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).cast(LONG).alias("max_length"),
            F.min(mode_sort_key)["value"].alias("top_value"),
            zero_if_null(F.max(F.when(is_not_null, F.col("count")))).alias("top_count"),
        )
    )


def audit_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key and not-null constraint violations in the shop database's exports."""
    tables = TableReader(spark, data_dir)
    customer_violations = count_constraint_violations(
        tables["customers"], "customers", "customer_id", ["is_active"]
    )
    refund_violations = count_constraint_violations(
        tables["refunds"], "refunds", "refund_id", ["order_id", "amount", "created_at"]
    )
    return customer_violations.union(refund_violations)


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch's order header fields to detect missing values, new codes and key skew."""
    return profile_columns(
        TableReader(spark, data_dir)["order_feed"], "batch_date", ORDER_HEADER.names
    )

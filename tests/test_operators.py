"""Tests that skew-resistant operators match their standard equivalents and split hot keys."""

import random
from collections import Counter
from datetime import date, timedelta
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillbook.days import DateBounds
from tillbook.operators.joins import lookup_join, semi_join
from tillbook.operators.quantiles import (
    lower_median,
    percentile,
    compute_cumulative_counts,
)
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.operators.series import fill_calendar

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark, num_rows, hot_key, id_col="id"):
    """Assign `hot_key` to a third of the rows; the rest get null (10%) or one of 500 keys."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 10 <> 1 THEN id % 500 END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {id_col}")


def max_task_row_fraction(rows):
    return max(Counter(row.task for row in rows).values()) / len(rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, how):
    facts_df = create_skewed_df(spark, 20_000, hot_key=7)
    lookup_df = spark.range(600).selectExpr("nullif(id % 300, 5) AS key", "id AS found")
    assert_rows_equal(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("key", [7, "NULL"])
def test_lookup_join_splits_hot_key_across_partitions(spark, key):
    lookup_df = spark.range(500).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup_join(
        create_skewed_df(spark, 60_000, key), lookup_df, ["key"], "left"
    )
    hot_key_rows = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter(f"key <=> {key}")
        .collect()
    )
    assert max_task_row_fraction(hot_key_rows) < 0.55


def test_inner_lookup_join_splits_hot_keys_on_either_side(spark):
    left_df = create_skewed_df(spark, 9_000, hot_key=7).withColumn(
        "id", F.xxhash64("id")
    )
    right_df = create_skewed_df(spark, 9_000, hot_key=8).select(
        "key", F.xxhash64("id").alias("other")
    )
    rows = (
        lookup_join(left_df, right_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(rows) == left_df.join(right_df, "key").count()
    for key in (7, 8):
        assert max_task_row_fraction([row for row in rows if row.key == key]) < 0.55


def test_lookup_join_coerces_key_types_and_preserves_colliding_columns(spark):
    facts_df = spark.range(3).selectExpr("-double(id) AS key", "'mine' AS _route")
    assert_rows_equal(
        lookup_join(facts_df, spark.range(1).toDF("key"), ["key"]), [(0.0, "mine")]
    )


def test_semi_join_matches_builtin_semi_join(spark):
    df = create_skewed_df(spark, 20_000, hot_key=7)
    keys_df = spark.range(90).selectExpr("int(nullif(id % 30 * 7, 14)) AS key")
    assert_rows_equal(
        semi_join(df, keys_df, ["key"]), df.join(keys_df, "key", "left_semi").collect()
    )


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_running_totals_and_lags_match_window_functions(spark, partition_by):
    df = create_skewed_df(spark, 3_000, hot_key=7).selectExpr(
        "*", "nullif(id % 7 - 3, 0) AS value", "if(id % 1500 = 0, id, NULL) AS rare"
    )
    order_by = [F.desc(F.col("id") % 5), "id"]
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.lag("id").over(window),
        F.last("rare", ignorenulls=True).over(preceding_window),
    )
    running_totals = {"place": F.lit(1), "balance": "value"}
    actual_df = with_running_totals_and_lags(
        df, partition_by, order_by, running_totals, previous=["id", "rare"]
    )
    assert_rows_equal(actual_df, expected_df.collect())


def test_order_statistics_are_exact(spark):
    rng = random.Random(5)
    groups = {
        n: [rng.randint(-40, 400) for _ in range(n)] for n in (1, 2, 3, 4, 101, 2_000)
    }
    groups[None] = [5, 5, 5, 9]
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    counts_df = compute_cumulative_counts(
        spark.createDataFrame(rows, "group int, value int"), ["group"], "value"
    )
    percentiles = [0, 25, 50, 99, 100]
    assert_rows_equal(
        counts_df.groupBy("group").agg(lower_median(), *map(percentile, percentiles)),
        [
            (group, median_low(values), *np.percentile(values, percentiles).tolist())
            for group, values in groups.items()
        ],
    )


def test_fill_calendar_adds_only_missing_dates_within_bounds(spark):
    def date_at(offset):
        return date(2030, 1, 10) + timedelta(days=offset)

    offsets_by_key = dict(
        within=[1, 3], ends=[0, 4], before=[-9, -5], after=[7, 9], around=[-2, 6]
    )
    rows = [
        (key, date_at(offset), 1)
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    daily_df = spark.createDataFrame(rows, "key string, date date, value int")
    assert_rows_equal(
        fill_calendar(
            daily_df, "key", DateBounds(F.lit(date_at(0)), F.lit(date_at(4)))
        ),
        rows
        + [
            (key, date_at(n), 0)
            for key in offsets_by_key
            for n in range(5)
            if n not in offsets_by_key[key]
        ],
    )

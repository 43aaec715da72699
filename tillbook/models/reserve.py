"""Estimate the outstanding refunds on each published day's sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.days import DateBounds
from tillbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    total,
)
from tillbook.models.holdout import log_model_metrics
from tillbook.plans.corrections import aggregate_refunds_by_first_run
from tillbook.sources.sales import read_sales, read_date_range
from tillbook.sources.tables import TableReader
from tillbook.storage.workspace import materialize


def refund_reserve(
    sales: DataFrame, refunds: DataFrame, date_range: DateBounds
) -> DataFrame:
    """Return each batch's order count and known, later and expected refunds as of the last run.

    Uses the additive loss reserving method. A refund's age is the number of runs between the sale
    and the first run that saw the refund. The amount per order at each age is estimated from the
    batches that have reached that age. A batch's expected refunds are its order count times the
    sum of those amounts over the ages it has not yet reached.
    """
    sales = materialize(sales.select("order_id", "batch_date"))
    first_seen_date = F.greatest("seen_from", "batch_date")
    # From here on there is at most one row per batch date and age, regardless of sales volume.
    loss_triangle = materialize(
        sales.join(aggregate_refunds_by_first_run(refunds), "order_id")
        .groupBy("batch_date", F.datediff(first_seen_date, "batch_date").alias("age"))
        .agg(total("amount").alias("amount"))
    )
    batch_age = F.datediff(date_range.last, "batch_date")
    is_known = F.col("age") <= batch_age
    daily_orders = (
        sales.groupBy("batch_date")
        .agg(F.count("*").alias("orders"))
        .withColumn("age", batch_age)
    )
    refunds_by_age = (
        loss_triangle.filter(is_known)
        .groupBy("age")
        .agg(total("amount").alias("amount"))
    )
    age_window = Window.orderBy(F.desc("age"))
    refund_per_order = safe_divide("amount", F.sum("orders").over(age_window))
    outstanding_per_order = F.sum("per_order").over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_refunds = loss_triangle.groupBy("batch_date").agg(
        total("amount", is_known).alias("known"),
        total("amount", ~is_known).alias("later"),
    )
    return (
        daily_orders.join(refunds_by_age, "age", "full")
        .withColumn("per_order", refund_per_order)
        .withColumn(
            "expected", F.least(F.col("orders") * outstanding_per_order, F.lit(0.0))
        )
        .filter(F.col("batch_date").isNotNull())
        .join(actual_refunds, "batch_date", "left")
        .select(
            "batch_date",
            "orders",
            *[
                zero_if_null(name).alias(f"{name}_refunds")
                for name in ("known", "later", "expected")
            ],
        )
    )


def refund_reserve_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each day's outstanding refunds and backtest against those that arrived later."""
    sales = read_sales(spark, data_dir)
    refunds = TableReader(spark, data_dir)["refunds"]
    reserve = materialize(
        cast_decimals_to_double(
            refund_reserve(sales, refunds, read_date_range(spark, data_dir))
        )
    )
    metrics = reserve.agg(
        total(F.abs("later_refunds")).alias("later_refunds"),
        total(F.abs(F.col("expected_refunds") - F.col("later_refunds"))).alias(
            "absolute_error"
        ),
    )
    log_model_metrics(spark, output_dir, "refund_reserve", metrics.first().asDict())
    return reserve

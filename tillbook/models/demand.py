"""Forecast daily order volume per city."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.days import DateBounds
from tillbook.functions.money import zero_if_null, safe_divide, total
from tillbook.functions.times import truncate_to_day
from tillbook.models.holdout import log_model_metrics, is_delivered_by
from tillbook.operators.sales import filter_known_cities, filter_valid_timestamps
from tillbook.operators.series import fill_calendar
from tillbook.sources.sales import read_sales, read_date_range
from tillbook.storage.workspace import materialize

_BASELINE_DAYS = 28
# Exponential decay constant for a city's level: a day's weight falls to 1/e after this many days.
_LEVEL_SMOOTHING_DAYS = 21


def forecast_demand(
    sales: DataFrame, date_range: DateBounds, horizon_days: int
) -> DataFrame:
    """Forecast the last `horizon_days` of `date_range` using sales from earlier batches.

    The forecast is the city's level multiplied by a weekday seasonality factor. Factors are pooled
    across cities because small cities have too few orders to estimate their own. The level is an
    exponentially weighted mean with one-off spikes and outages clipped. `baseline_orders` is the
    simple 28-day mean used as a benchmark.
    """
    cutoff = F.date_sub(date_range.last, horizon_days)
    counts = (
        filter_known_cities(filter_valid_timestamps(sales))
        .groupBy("city", truncate_to_day("created_at").alias("date"))
        .agg(
            F.count("*").alias("actual_orders"),
            F.count_if(is_delivered_by(cutoff)).alias("known"),
        )
    )
    calendar_range = DateBounds(F.least(date_range.first, cutoff), date_range.last)
    daily_orders = materialize(fill_calendar(counts, "city", calendar_range))

    city_window = Window.partitionBy("city")
    age_days = F.datediff(cutoff, "date")
    is_training = F.col("date").between(date_range.first, cutoff)
    known_orders = F.col("known")
    factor = F.col("factor")
    weight = F.when(is_training, F.exp(-age_days / _LEVEL_SMOOTHING_DAYS))

    def estimate_level(orders: Column) -> Column:
        return zero_if_null(
            safe_divide(
                F.sum(weight * orders).over(city_window),
                F.sum(weight * factor).over(city_window),
            )
        )

    expected = F.col("rough_level") * factor
    # Allow three standard deviations of a Poisson count, plus 10% for normal drift.
    tolerance = 3 * F.sqrt(expected + 1) + expected / 10
    clipped_orders = F.least(
        F.greatest(known_orders, expected - tolerance), expected + tolerance
    )
    recent_orders = F.when(age_days.between(0, _BASELINE_DAYS - 1), known_orders)
    return (
        daily_orders.withColumn(
            "factor", _weekday_factor(daily_orders.filter(is_training))
        )
        .withColumn("rough_level", estimate_level(known_orders))
        .withColumns(
            {
                "forecast_orders": estimate_level(clipped_orders) * factor,
                "baseline_orders": zero_if_null(F.sum(recent_orders).over(city_window))
                / _BASELINE_DAYS,
                "city_known": F.sum(known_orders).over(city_window),
            }
        )
        .filter((F.col("city_known") > 0) & age_days.between(-horizon_days, -1))
        .select("city", "date", "actual_orders", "forecast_orders", "baseline_orders")
    )


def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 14,
) -> DataFrame:
    """Forecast daily orders per city two weeks ahead and evaluate on the last two weeks."""
    sales = read_sales(spark, data_dir)
    date_range = read_date_range(spark, data_dir)
    forecast = forecast_demand(sales, date_range, held_out_days)
    absolute_errors = [
        total(F.abs(F.col(f"{name}_orders") - F.col("actual_orders"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    metrics = forecast.agg(
        total("actual_orders").alias("actual_orders"), *absolute_errors
    ).first()
    log_model_metrics(spark, output_dir, "demand", metrics.asDict())
    return forecast.drop("baseline_orders")


def _weekday_factor(train_df: DataFrame) -> Column:
    """Return mean orders across cities for the row's weekday, or the overall mean if unseen."""
    known_orders = F.col("known")
    weekday_means = [
        F.coalesce(
            F.avg(F.when(F.weekday("date") == weekday, known_orders)),
            F.avg(known_orders),
            F.lit(0.0),
        )
        for weekday in range(7)
    ]
    return F.lit(train_df.agg(F.array(*weekday_means)).first()[0])[F.weekday("date")]

"""Reports on customer purchase behaviour, retention and revenue concentration."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.days import DateBounds
from tillbook.functions.money import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    total,
)
from tillbook.functions.times import truncate_to_day, seconds_between, truncate_to_week
from tillbook.operators.joins import lookup_join
from tillbook.operators.quantiles import value_at_rank, compute_cumulative_counts
from tillbook.operators.sales import filter_known_cities, filter_valid_timestamps
from tillbook.operators.sequences import with_running_totals_and_lags
from tillbook.operators.series import fill_calendar
from tillbook.schemas import LONG, TIMESTAMP_NTZ
from tillbook.sources.sales import read_net_sales, read_sales, read_date_range
from tillbook.storage.workspace import materialize

ACTIVITY_PERIODS = (1, 7, 28)
# A customer qualifies for a tier if higher-ranked customers account for less than this percentage
# of net revenue.
TIER_LIMITS = {"A": 80, "B": 95}
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_WEEK = 168 * _SECONDS_PER_HOUR
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def compute_rfm_scores(net_sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to `num_buckets` by the share of customers with a lower value.

    A score is one plus the number of quantile thresholds that the value strictly exceeds. This
    avoids ranking all customers: only the thresholds are collected, then applied as literals.
    """
    customers = materialize(
        filter_valid_timestamps(net_sales)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max(truncate_to_day("created_at"))).alias("last_day"),
            F.count("*").alias("orders"),
            total("net").alias("net"),
        )
    )
    measures = {"r_score": "last_day", "f_score": "orders", "m_score": "net"}
    measure_values = customers.unpivot([], list(measures.values()), "measure", "value")
    quantiles = [
        value_at_rank(F.ceil(F.col("size") * k / num_buckets))
        for k in range(1, num_buckets + 1)
    ]
    measure_quantiles = (
        compute_cumulative_counts(measure_values, ["measure"], "value")
        .groupBy("measure")
        .agg(F.array(*quantiles))
    )
    thresholds = dict.fromkeys(measures.values(), [0]) | dict(
        measure_quantiles.collect()
    )

    def compute_score(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > threshold).cast("int")
                for threshold in thresholds[measure]
            ),
            F.lit(1),
        )

    return customers.select(
        "customer_id",
        (F.lit(thresholds["last_day"][-1]) - F.col("last_day"))
        .cast(LONG)
        .alias("recency_days"),
        "orders",
        "net",
        *[compute_score(measure).alias(name) for name, measure in measures.items()],
    )


def build_weekly_cohorts(net_sales: DataFrame) -> DataFrame:
    """Compute buyers, retention and net revenue by first-purchase week and weeks elapsed."""
    cohort_window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohort_size = F.first("buyers").over(cohort_window)
    return (
        filter_valid_timestamps(net_sales)
        .groupBy("customer_id", truncate_to_week("created_at").alias("week"))
        .agg(total("net").alias("net"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            F.floor(F.datediff("week", "cohort_week") / 7).alias("week_no"),
        )
        .agg(F.count("*").alias("buyers"), total("net").alias("net"))
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "buyers",
            safe_divide("buyers", cohort_size).alias("retention"),
            "net",
            safe_divide(F.sum("net").over(cohort_window), cohort_size).alias(
                "cumulative_net_per_customer"
            ),
        )
    )


def build_order_sequence(
    sales: DataFrame, most_sales_per_window: int = 10_000
) -> DataFrame:
    """Compute each sale's sequence number, time gap, running gross and prior 7-day gross.

    Each sale also emits an expiry event 168 hours later, so the 7-day sum is the customer's earlier
    gross minus the expired gross. All metrics are therefore running aggregates over the same
    partitioning and share one shuffle. To handle skew, customers with more than
    `most_sales_per_window` sales are also partitioned by hour, and each hour is offset by the
    totals of the preceding hours.
    """
    partition_cols = ["customer_id", "hour"]
    event_time = F.col("second")
    gross = F.col("gross")
    sales = materialize(
        filter_valid_timestamps(sales).select(
            "order_id", "customer_id", "created_at", "gross"
        )
    )
    skewed_customers = materialize(
        sales.groupBy("customer_id").count().filter(f"count > {most_sales_per_window}")
    )
    epoch_seconds = seconds_between(
        F.lit("1970-01-01").cast(TIMESTAMP_NTZ), "created_at"
    ).cast(LONG)
    is_sale = F.col("delay") == 0
    is_skewed = F.col("count").isNotNull()

    def build_events(join_type: str) -> DataFrame:
        return (
            lookup_join(sales, skewed_customers, ["customer_id"], join_type)
            .withColumn("delay", F.explode(F.lit([0, _SECONDS_PER_WEEK])))
            .withColumn("second", epoch_seconds + F.col("delay"))
            .withColumn(
                "hour",
                F.when(is_skewed, F.floor(event_time / _SECONDS_PER_HOUR)).otherwise(0),
            )
        )

    measures = {
        "sales": F.count_if(is_sale),
        "sold": F.sum(F.when(is_sale, gross)),
        "expired": F.sum(F.when(~is_sale, gross)),
        "latest": F.max(F.when(is_sale, event_time)),
    }
    hourly_totals = (
        build_events("inner")
        .groupBy(*partition_cols)
        .agg(*[expr.alias(name) for name, expr in measures.items()])
    )
    prior_hours_window = (
        Window.partitionBy("customer_id").orderBy("hour").rowsBetween(*_PRECEDING_FRAME)
    )
    offsets = hourly_totals.select(
        *partition_cols,
        *[
            F.sum(name).over(prior_hours_window).alias(f"carried_{name}")
            for name in list(measures)[:-1]
        ],
        F.max("latest").over(prior_hours_window).alias("carried_latest"),
    )
    event_window = Window.partitionBy(*partition_cols).orderBy(
        event_time, "delay", "order_id"
    )
    running_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_seconds_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(event_time)
        .rangeBetween(*_PRECEDING_FRAME)
    )
    running_measures = {
        **{name: expr.over(running_window) for name, expr in measures.items()},
        "latest": measures["latest"].over(event_window.rowsBetween(*_PRECEDING_FRAME)),
        "sold_before": measures["sold"].over(prior_seconds_window),
    }

    def add_offset(name: str, offset_name: str | None = None) -> Column:
        return zero_if_null(name) + zero_if_null(f"carried_{offset_name or name}")

    return (
        build_events("left")
        .withColumns(running_measures)
        .filter(is_sale)
        .join(offsets, partition_cols, "left")
        .select(
            *sales.columns,
            add_offset("sales").alias("order_no"),
            (event_time - F.coalesce("latest", "carried_latest")).alias("gap_seconds"),
            add_offset("sold").alias("running_gross"),
            (add_offset("sold_before", "sold") - add_offset("expired")).alias(
                "prior_7d_gross"
            ),
        )
    )


def count_active_customers(sales: DataFrame, date_bounds: DateBounds) -> DataFrame:
    """Count new customers and rolling distinct active customers for each city and day.

    Each purchase day starts an activity interval that ends after the rolling period or at the
    customer's next purchase, whichever comes first. Intervals never overlap for a customer, so a
    running sum of starts minus ends gives exact distinct counts.
    """
    customer_window = Window.partitionBy("city", "customer_id").orderBy("day")
    purchase_days = (
        filter_known_cities(filter_valid_timestamps(sales))
        .select("city", "customer_id", truncate_to_day("created_at").alias("day"))
        .distinct()
        .withColumns(
            {
                "before": F.lag("day").over(customer_window),
                "next": F.lead("day").over(customer_window),
            }
        )
    )
    event_dates = {
        "new_customers": F.when(F.col("before").isNull(), F.col("day")),
        "starts": F.col("day"),
        **{
            f"ends_{n}": F.least(F.date_add("day", n), "next") for n in ACTIVITY_PERIODS
        },
    }
    daily_counts = (
        purchase_days.withColumns(event_dates)
        .unpivot("city", list(event_dates), "event", "date")
        .dropna(subset="date")
        .groupBy("city", "date")
        .agg(*[F.count_if(F.col("event") == name).alias(name) for name in event_dates])
    )
    running_window = Window.partitionBy("city").orderBy("date")
    active_counts = [
        F.sum(F.col("starts") - F.col(f"ends_{n}"))
        .over(running_window)
        .alias(f"customers_{n}d")
        for n in ACTIVITY_PERIODS
    ]
    return (
        fill_calendar(daily_counts, "city", date_bounds)
        .select("city", "date", "new_customers", *active_counts)
        .filter(F.col("date").between(date_bounds.first, date_bounds.last))
    )


def compute_revenue_concentration(net_sales: DataFrame) -> DataFrame:
    """Rank customers with positive net revenue, adding their cumulative share and ABC tier."""
    customers = (
        net_sales.groupBy("customer_id")
        .agg(total("net").alias("net"))
        .filter(F.col("net") > 0)
    )
    running_measures = {"place": F.lit(1), "through": "net"}
    ranked = with_running_totals_and_lags(
        customers, [], [-F.col("net"), "customer_id"], running_measures
    )
    total_net = F.lit(ranked.agg(total("net")).first()[0])
    scaled_prior_net = (F.col("through") - F.col("net")) * 100
    tiers = [
        F.when(scaled_prior_net < total_net * limit, tier)
        for tier, limit in TIER_LIMITS.items()
    ]
    return ranked.select(
        "customer_id",
        "net",
        "place",
        safe_divide("through", total_net).alias("cumulative_share"),
        F.coalesce(*tiers, F.lit("C")).alias("tier"),
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buying customer by recency, frequency and net spend."""
    return cast_decimals_to_double(compute_rfm_scores(read_net_sales(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and net revenue for weekly cohorts of first-time buyers."""
    return cast_decimals_to_double(
        build_weekly_cohorts(read_net_sales(spark, data_dir))
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically, with time gaps and running totals."""
    return cast_decimals_to_double(build_order_sequence(read_sales(spark, data_dir)))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's distinct buyers over the last 1, 7 and 28 days, for every day."""
    return count_active_customers(
        read_sales(spark, data_dir), read_date_range(spark, data_dir)
    )


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net revenue and assign ABC tiers by cumulative share."""
    return cast_decimals_to_double(
        compute_revenue_concentration(read_net_sales(spark, data_dir))
    )

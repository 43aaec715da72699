"""Revenue by time, city and channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.days import DateBounds
from tillbook.functions.money import cast_decimals_to_double, safe_divide, total
from tillbook.functions.times import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_week,
)
from tillbook.operators.quantiles import percentile, compute_cumulative_counts
from tillbook.operators.revenue import (
    PUBLISHED_COLUMN_NAMES,
    compute_order_revenue,
    filter_reportable_orders,
)
from tillbook.operators.sales import filter_known_cities, filter_valid_timestamps
from tillbook.operators.series import fill_calendar
from tillbook.sources.sales import read_net_sales, read_sales, read_date_range
from tillbook.sources.tables import TableReader


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate the order history into a cube over month, city and channel.

    Orders are pre-aggregated per customer to reduce the number of rows the cube expands.
    """
    customer_totals = (
        filter_reportable_orders(orders)
        .groupBy(
            truncate_to_month("date").alias("month"), "city", "channel", "customer_id"
        )
        .agg(
            F.count("*").alias("orders"),
            *[total(name).alias(name) for name in PUBLISHED_COLUMN_NAMES],
        )
    )
    return customer_totals.cube("month", "city", "channel").agg(
        total("orders").alias("orders_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        *[
            total(measure).alias(name)
            for measure, name in PUBLISHED_COLUMN_NAMES.items()
        ],
    )


def compute_revenue_trend(net_sales: DataFrame, date_range: DateBounds) -> DataFrame:
    """Return net revenue, rolling totals and week-over-week change per city and day in range."""
    daily_revenue = (
        filter_known_cities(net_sales)
        .withColumn("date", truncate_to_day("created_at"))
        .filter(F.col("date").between(date_range.first, date_range.last))
        .groupBy("city", "date")
        .agg(total("net").alias("net"))
    )
    city_window = Window.partitionBy("city").orderBy("date")
    month_window = Window.partitionBy("city", truncate_to_month("date")).orderBy("date")
    return fill_calendar(daily_revenue, "city", date_range).withColumns(
        {
            "net_7d": F.sum("net").over(city_window.rowsBetween(-6, Window.currentRow)),
            "net_month_to_date": F.sum("net").over(month_window),
            "week_change": F.col("net") - F.lag("net", 7).over(city_window),
        }
    )


def detect_revenue_anomalies(
    sales: DataFrame,
    date_range: DateBounds,
    lookback_weeks: int = 4,
    min_sales: int = 10,
    factor: int = 2,
) -> DataFrame:
    """Flag days when a city's gross is over `factor` times above or below its weekday mean."""
    daily_revenue = (
        filter_known_cities(filter_valid_timestamps(sales))
        .groupBy("city", truncate_to_day("created_at").alias("date"))
        .agg(total("gross").alias("gross"), F.count("*").alias("sales"))
    )
    lookback_window = (
        Window.partitionBy("city", F.weekday("date"))
        .orderBy("date")
        .rowsBetween(-lookback_weeks, -1)
    )
    scaled_gross = F.col("gross") * lookback_weeks
    lookback_gross = F.col("earlier_gross")
    direction = F.when(scaled_gross > lookback_gross * factor, "spike").when(
        scaled_gross * factor < lookback_gross, "drop"
    )
    return (
        fill_calendar(daily_revenue, "city", date_range)
        .withColumns(
            {
                f"earlier_{name}": F.sum(name).over(lookback_window)
                for name in ("gross", "sales")
            }
        )
        .filter(
            F.col("date").between(
                F.date_add(date_range.first, 7 * lookback_weeks), date_range.last
            )
        )
        .filter((lookback_gross > 0) & (F.col("earlier_sales") >= min_sales))
        .filter(direction.isNotNull())
        .withColumns(
            {
                "baseline": safe_divide(lookback_gross, F.lit(lookback_weeks)),
                "direction": direction,
            }
        )
        .select("city", "date", "gross", "baseline", "direction")
    )


def compute_channel_mix(sales: DataFrame) -> DataFrame:
    """Return gross revenue by channel and the app/web customer overlap per week and city."""
    channel = F.when(F.col("channel").isin("app", "web"), F.col("channel")).otherwise(
        "other"
    )
    channels = ("app", "web", "other")
    customer_totals = (
        filter_known_cities(filter_valid_timestamps(sales))
        .groupBy(truncate_to_week("created_at").alias("week"), "city", "customer_id")
        .agg(
            *[
                F.sum(F.when(channel == name, F.col("gross"))).alias(name)
                for name in channels
            ]
        )
    )
    uses_both_channels = F.col("app").isNotNull() & F.col("web").isNotNull()
    return customer_totals.groupBy("week", "city").agg(
        *[total(name).alias(f"{name}_gross") for name in channels],
        safe_divide(total("app"), total("app") + total("web") + total("other")).alias(
            "app_share"
        ),
        F.count("*").alias("customers"),
        F.count_if(uses_both_channels).alias("both_channel_customers"),
    )


def compute_net_value_distribution(net_sales: DataFrame) -> DataFrame:
    """Return the count, mean and exact percentiles of net order values per month and channel."""
    sales_with_month = filter_valid_timestamps(net_sales).withColumn(
        "month", truncate_to_month("created_at")
    )
    return (
        compute_cumulative_counts(sales_with_month, ["month", "channel"], "net")
        .groupBy("month", "channel")
        .agg(
            total("copies").alias("orders"),
            safe_divide(total(F.col("value") * F.col("copies")), total("copies")).alias(
                "mean_net"
            ),
            *[percentile(percent).alias(f"p{percent}") for percent in (25, 50, 90, 99)],
        )
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published sales by month, city and channel, with exact distinct customer counts."""
    tables = TableReader(spark, data_dir)
    orders = compute_order_revenue(
        tables["order_feed"], tables["customers"], tables["refunds"]
    )
    return cast_decimals_to_double(build_revenue_cube(orders))


def city_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily time series of net revenue for each city."""
    sales = read_net_sales(spark, data_dir)
    return cast_decimals_to_double(
        compute_revenue_trend(sales, read_date_range(spark, data_dir))
    )


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a city's gross is more than double or less than half its recent baseline."""
    sales = read_sales(spark, data_dir)
    return cast_decimals_to_double(
        detect_revenue_anomalies(sales, read_date_range(spark, data_dir))
    )


def channel_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare app and web sales per city and week."""
    return cast_decimals_to_double(compute_channel_mix(read_sales(spark, data_dir)))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distribution of net order value per month and channel."""
    return compute_net_value_distribution(read_net_sales(spark, data_dir))

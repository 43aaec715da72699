"""Daily time series operators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.days import DateBounds


def fill_calendar(daily_df: DataFrame, key: str, bounds: DateBounds) -> DataFrame:
    """Fill in missing dates within `bounds` for each `key`, setting their measures to 0.

    `daily_df` must have at most one row per key and `date`. Each row is exploded over the adjacent
    missing dates, so the input is scanned once. Rows outside the bounds are kept, but gaps outside
    the bounds are not filled.
    """
    window = Window.partitionBy(key).orderBy("date")
    day = F.col("date")
    is_first = F.lag(day).over(window).isNull()
    start = F.when(is_first, bounds.first).otherwise(F.greatest(day, bounds.first))
    end = F.least(F.date_sub(F.lead(day).over(window), 1), bounds.last)
    is_valid_range = F.col("start") <= F.col("end")
    fill_dates = F.when(is_valid_range, F.sequence("start", "end")).otherwise(F.array())
    measures = [name for name in daily_df.columns if name not in (key, "date")]
    return (
        daily_df.withColumns({"start": start, "end": end})
        .withColumn("day", F.explode(F.array_union(F.array(day), fill_dates)))
        .select(
            key,
            F.col("day").alias("date"),
            *[
                F.when(F.col("day") == day, F.col(m)).otherwise(0).alias(m)
                for m in measures
            ],
        )
    )

"""Date lists and ranges. They scale with the number of days, not rows, so they stay small."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.times import ISO_DATE_PATTERN
from tillbook.schemas import DATE


def parse_day(day: date | str) -> date:
    """Parse a strict `YYYY-MM-DD` date. Raise `ValueError` for other formats or invalid dates."""
    if not re.fullmatch(ISO_DATE_PATTERN, str(day), re.ASCII):
        raise ValueError(f"{day!r} is not a date of the form YYYY-MM-DD")
    return date.fromisoformat(str(day))


def day_range(start: date | str, end: date | str | None = None) -> list[date]:
    """Return all dates from `start` to `end` inclusive. `end` defaults to `start`."""
    start, end = parse_day(start), parse_day(start if end is None else end)
    if end < start:
        raise ValueError(f"The range from {start} to {end} ends before it starts")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


@dataclass(frozen=True)
class DateBounds:
    """Inclusive date bounds as literal columns; both are null for an empty feed."""

    first: Column
    last: Column

    def each_day(self) -> Column:
        """Explode each row into one row per day in the range."""
        return F.explode(F.sequence(self.first, self.last))


def get_batch_date_bounds(feed_df: DataFrame) -> DateBounds:
    """Return the feed's minimum and maximum `batch_date`."""
    min_date, max_date = feed_df.agg(F.min("batch_date"), F.max("batch_date")).first()
    return DateBounds(F.lit(min_date).cast(DATE), F.lit(max_date).cast(DATE))


def collect_distinct_days(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Collect a column's distinct dates in ascending order. The column must not contain nulls."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def day_array(days: Collection[date]) -> Column:
    """Return the dates as an array literal, in ascending order."""
    date_literals = ", ".join(f"'{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"CAST(array({date_literals}) AS array<date>)")


def create_days_df(
    spark: SparkSession, days: Collection[date], column: str = "batch_date"
) -> DataFrame:
    """Create a DataFrame with one row per date."""
    return spark.range(1, numPartitions=1).select(
        F.explode(day_array(days)).alias(column)
    )


def filter_by_days(
    df: DataFrame, days: Collection[date], column: str = "batch_date"
) -> DataFrame:
    """Filter to the given dates with a predicate that can be pushed down to the scan."""
    return df.filter(F.col(column).isin(sorted(days)))

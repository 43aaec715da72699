"""Expressions for dates and wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName, as_column
from tillbook.schemas import DATE, TIMESTAMP_NTZ

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIMESTAMP_PATTERN = rf"\A{ISO_DATE_PATTERN}(?:[ T]\d\d:\d\d:\d\d)?\z"


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm:ss`; else null.

    A plain cast would also accept fractional seconds, time zones and padding, coercing dirty values.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast(DATE)


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return F.make_dt_interval(hours=F.lit(hours))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Return the start of the hour. `date_trunc` would shift timestamps that fall in a DST gap."""
    return truncate_to_day(timestamp).cast(TIMESTAMP_NTZ) + hours_interval(
        F.hour(timestamp)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")

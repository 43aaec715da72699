"""Exact order statistics for groups of any size.

Spark's `percentile` holds all distinct values of a group in one buffer. `compute_cumulative_counts`
instead ranks them across tasks; the other functions are aggregates over its result.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName, as_column
from tillbook.operators.sequences import with_running_totals_and_lags


def compute_cumulative_counts(
    df: DataFrame,
    group_by: Sequence[str],
    value: ColumnOrName,
    weight: str | None = None,
) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct non-null `value`.

    `copies` is the value's frequency, `through` its inclusive cumulative frequency, and `size` the
    group total. Rows are weighted by the `weight` column, if given.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    counts = (
        df.select(
            *group_by, as_column(value).alias("value"), row_weight.alias("copies")
        )
        .filter(F.col("value").isNotNull())
        .groupingSets([[*group_by, "value"], list(group_by)], *group_by, "value")
        .agg(F.sum("copies").alias("copies"))
    )
    # The group total has a null value and sorts first, so a running sum propagates it to every row.
    is_total = F.col("value").isNull()
    running_totals = {
        "size": F.when(is_total, F.col("copies")),
        "through": F.when(~is_total, F.col("copies")),
    }
    return with_running_totals_and_lags(
        counts, group_by, ["value"], running_totals
    ).filter(~is_total)


def value_at_rank(rank: Column) -> Column:
    """Return the group's value at a 1-based ascending `rank`, which may depend on its `size`."""
    return F.min(F.when(F.col("through") >= rank, F.col("value")))


def lower_median() -> Column:
    """Return the median, taking the lower of the two middle values for an even-sized group."""
    return value_at_rank(F.ceil(F.col("size") / 2))


def percentile(percent: int) -> Column:
    """Return the exact percentile, linearly interpolated between the two nearest values."""
    rank = (F.col("size") - 1) * F.lit(Decimal(percent) / 100) + 1
    lower = value_at_rank(F.floor(rank))
    upper = value_at_rank(F.ceil(rank))
    return lower.cast("double") + ((upper - lower) * F.max(rank % 1)).cast("double")

"""Helpers for array expressions whose cost must stay near-linear on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark would otherwise re-evaluate it for every array element when it is used inside a lambda.
    """
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(levels, items, scan_step)

    return let(values, scan)


def running_totals(values: Column) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return prefix_scan(values, lambda acc, x: acc + x)


def runs(items: Column, is_boundary: Callable[[Column, Column], Column]) -> Column:
    """Split an array into subarrays between adjacent elements for which `is_boundary` is true."""

    def split_runs(array: Column) -> Column:
        indices = F.transform(array, lambda _, i: i)
        starts = F.filter(
            indices, lambda i: (i == 0) | is_boundary(F.get(array, i - 1), array[i])
        )
        return let(
            starts,
            lambda offsets: F.transform(
                offsets, lambda start, k: slice_run(array, start, offsets, k)
            ),
        )

    def slice_run(
        array: Column, start: Column, starts: Column, run_index: Column
    ) -> Column:
        end = F.coalesce(F.get(starts, run_index + 1), F.size(array))
        return F.slice(array, start + 1, end - start)

    return let(items, split_runs)


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)

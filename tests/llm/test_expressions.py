"""Tests that array expressions match plain Python, including at lengths around powers of two."""

from itertools import accumulate, groupby

from pyspark.sql import functions as F

from tests.llm.corpus import table
from tillbook.llm.expressions import running_totals, runs, prefix_scan


def test_scans_and_runs_match_itertools_across_array_lengths(spark):
    arrays = [
        [n * n % 7 for n in range(size)] for size in [*range(35), 1023, 1024, 1025]
    ]
    values = F.col("values")
    result_df = table(
        spark, "values array<int>", [(arr,) for arr in [None, *arrays]]
    ).select(
        running_totals(values),
        prefix_scan(values, F.greatest),
        runs(values, lambda a, b: a != b),
    )
    assert result_df.collect() == [(None, None, None)] + [
        (
            list(accumulate(arr)),
            list(accumulate(arr, max)),
            [list(run) for _, run in groupby(arr)],
        )
        for arr in arrays
    ]

"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import DAY, make_feed, item, order, run_sql, write_tables
from tillbook.operators.duckdb_sql import CONSOLIDATION_CTES, SALES_CTES
from tillbook.reports.estimates import (
    approx_heavy_skus,
    approx_order_value_quantiles,
    approx_unique_customers,
)


@pytest.fixture(params=["dirty_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_customers_is_within_five_percent(spark, data_dir):
    periods = {"week": "week", "month": "date_trunc('month', date)", "all": "NULL"}
    query = f"WITH {SALES_CTES} " + " UNION ALL ".join(
        f"""SELECT '{grain}', start, city, count(*), count(DISTINCT customer_id)
            FROM (SELECT *, {start}::DATE AS start FROM timed_sales WHERE city IS NOT NULL)
            GROUP BY start, ROLLUP (city)""" for grain, start in periods.items()
    )
    exact_counts = {row[:4]: row[4] for row in run_sql(data_dir, query)[1]}
    estimates = approx_unique_customers(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"""
        WITH {SALES_CTES} SELECT city, list(gross::DOUBLE ORDER BY gross) FROM sales
        WHERE city IS NOT NULL GROUP BY ROLLUP (city)"""
    values_by_city = dict(run_sql(data_dir, query)[1])
    estimates = approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (c, p) for c in values_by_city for p in (50, 90, 95, 99)
    }
    for city, percentile, order_count, estimate in estimates:
        values = values_by_city[city]
        assert order_count == len(values) and estimate in values
        assert bisect_left(values, estimate) * 100 <= (percentile + 0.5) * order_count
        assert bisect_right(values, estimate) * 100 >= (percentile - 0.5) * order_count


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, data_dir):
    query = f"""
        WITH {CONSOLIDATION_CTES}
        SELECT week, sku, sum(count(*)) OVER (PARTITION BY week), count(*)
        FROM (SELECT *, date_trunc('week', batch_date)::DATE AS week FROM items)
        WHERE payment_status = 'paid' AND unit_price >= 0 AND sku IS NOT NULL GROUP BY week, sku"""
    estimates = {
        row[:3]: row[3] for row in approx_heavy_skus(spark, data_dir).collect()
    }
    for week, sku, week_lines, sku_lines in run_sql(data_dir, query)[1]:
        if (estimate := estimates.pop((week, sku, week_lines), None)) is None:
            assert sku_lines < 0.01 * week_lines
        else:
            assert sku_lines >= 0.005 * week_lines
            assert abs(estimate - sku_lines) <= 0.0025 * week_lines
    assert not estimates


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def make_order(index):
        skus = [f"rare{index}-{n}" for n in range(98)] + ["heavy", f"light{index % 3}"]
        return order(f"o{index}", *[item(1, 1, sku) for sku in skus])

    data_dir = write_tables(
        tmp_path, order_feed=make_feed(*map(make_order, range(1000)))
    )
    ((week, sku, week_lines, estimate),) = approx_heavy_skus(spark, data_dir).collect()
    assert week <= DAY and (sku, week_lines) == ("heavy", 100_000)
    assert estimate == pytest.approx(1000, abs=250)

"""Boundary value tests for report thresholds, with hand-calculated expected results."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    DAY,
    assert_rows_equal,
    customer,
    make_feed,
    item,
    order,
    refund,
    write_tables,
)
from tillbook.quality.duplicates import duplicate_refund_suspects, resubmitted_orders
from tillbook.reports.bridge import revenue_price_volume_bridge
from tillbook.reports.customers import (
    customer_revenue_concentration,
    customer_rfm_scores,
    build_order_sequence,
)
from tillbook.reports.revenue import daily_revenue_anomalies
from tillbook.sources.sales import read_sales
from tillbook.streaming.refunds import stream_order_refund_match

SECONDS_PER_WEEK = 168 * 3600


def after(seconds):
    return str(datetime(2030, 1, 2, 12) + timedelta(seconds=seconds))


def write_spending_tables(data_dir, **spend_by_customer):
    orders = [
        order(name, item(1, net), customer=name)
        for name, net in spend_by_customer.items()
    ]
    return write_tables(
        data_dir,
        order_feed=make_feed(*orders),
        customers=map(customer, spend_by_customer),
    )


def test_rfm_scores_use_minimum_rank_for_ties(spark, tmp_path):
    data_dir = write_spending_tables(tmp_path, a=1, b=2, c=2, d=2, e=3)
    scores_df = customer_rfm_scores(spark, data_dir).select(
        "customer_id", "r_score", "f_score", "m_score"
    )
    assert_rows_equal(
        scores_df,
        [(name, 1, 1, score) for name, score in zip("abcde", [1, 2, 2, 2, 5])],
    )


@pytest.mark.parametrize(("first", "tiers"), [(80, "ABC"), (79.99, "AAB")])
def test_tier_changes_when_preceding_cumulative_share_reaches_threshold(
    spark, tmp_path, first, tiers
):
    data_dir = write_spending_tables(tmp_path, a=first, b=15, c=5)
    ranked_df = customer_revenue_concentration(spark, data_dir).select("place", "tier")
    assert_rows_equal(ranked_df, enumerate(tiers, start=1))


def test_exactly_double_or_half_baseline_is_not_an_anomaly(spark, tmp_path):
    target_date = DAY + timedelta(days=28)
    gross_by_city = {"double": 20, "above": 20.01, "half": 5, "below": 4.99, "thin": 99}
    orders = [
        order(city, item(1, gross), customer=city, day=target_date)
        for city, gross in gross_by_city.items()
    ]
    for city in gross_by_city:
        orders += [
            order(f"{city}{n}", item(1, 4), customer=city)
            for n in range(10 - (city == "thin"))
        ]
    data_dir = write_tables(
        tmp_path,
        order_feed=make_feed(*orders),
        customers=map(customer, gross_by_city, gross_by_city),
    )
    assert_rows_equal(
        daily_revenue_anomalies(spark, data_dir),
        [
            ("above", target_date, 20.01, 10.0, "spike"),
            ("below", target_date, 4.99, 10.0, "drop"),
        ],
    )


@pytest.mark.parametrize("most_sales_per_window", [1, 100])
def test_recent_spend_lookback_is_one_week_inclusive(
    spark, tmp_path, most_sales_per_window
):
    sales = {
        "a": (0, 1),
        "b": (0, 2),
        "c": (SECONDS_PER_WEEK, 4),
        "d": (SECONDS_PER_WEEK + 1, 8),
        "e": (3 * SECONDS_PER_WEEK, 16),
    }
    orders = [
        order(order_id, item(1, gross), at=after(offset))
        for order_id, (offset, gross) in sales.items()
    ]
    data_dir = write_tables(
        tmp_path, order_feed=make_feed(*orders), customers=[customer("c1")]
    )
    sequence_df = build_order_sequence(
        read_sales(spark, data_dir), most_sales_per_window
    )
    assert_rows_equal(
        sequence_df.drop("customer_id", "created_at", "gross"),
        [
            ("a", 1, None, 1.0, 0.0),
            ("b", 2, 0, 3.0, 0.0),
            ("c", 3, SECONDS_PER_WEEK, 7.0, 3.0),
            ("d", 4, 1, 15.0, 4.0),
            ("e", 5, 2 * SECONDS_PER_WEEK - 1, 31.0, 0.0),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_hourly_windows_match_single_window_per_customer(spark, dirty_dir):
    sales_df = read_sales(spark, dirty_dir)
    assert_rows_equal(
        build_order_sequence(sales_df, most_sales_per_window=5),
        build_order_sequence(sales_df).collect(),
    )


def test_refund_matches_within_one_week_after_order_inclusive(spark, tmp_path):
    refunds = [
        refund(str(offset), "A", -1, after(offset))
        for offset in (-1, 0, SECONDS_PER_WEEK, SECONDS_PER_WEEK + 0.001)
    ]
    data_dir = write_tables(tmp_path, order_feed=make_feed(order("A")), refunds=refunds)
    assert_rows_equal(
        stream_order_refund_match(spark, data_dir).select("refund_id"),
        [("0",), (str(SECONDS_PER_WEEK),)],
    )


def test_detects_duplicates_within_ten_minutes_inclusive(spark, tmp_path):
    offsets = {"a": 0, "b": 600, "c": 1201, "d": 1201}
    data_dir = write_tables(
        tmp_path,
        order_feed=make_feed(
            *[
                order(order_id, item(1, 5), at=after(offset))
                for order_id, offset in offsets.items()
            ]
        ),
        refunds=[
            refund(refund_id, "A", -1, after(offset))
            for refund_id, offset in offsets.items()
        ],
        customers=[customer("c1")],
    )
    orders_df = resubmitted_orders(spark, data_dir).select(
        "order_id", "previous_order_id"
    )
    refunds_df = duplicate_refund_suspects(spark, data_dir).select(
        "refund_id", "previous_refund_id"
    )
    for duplicates_df in (orders_df, refunds_df):
        assert_rows_equal(duplicates_df, [("b", "a"), ("d", "c")])


def test_revenue_bridge_rounds_half_up_and_stops_at_last_week(spark, tmp_path):
    next_week = DAY + timedelta(days=7)
    week_start = DAY - timedelta(days=DAY.weekday())
    orders = make_feed(
        order("A", item(1, 1), item(1, 1.01), item(1, 7, "dropped"), item(1, 1, None)),
        order("B", item(1, 2), item(1, 3, None), day=next_week),
    )
    data_dir = write_tables(tmp_path, order_feed=orders, customers=[customer("c1")])
    assert_rows_equal(
        revenue_price_volume_bridge(spark, data_dir),
        [
            ("Paris", week_start, 0.0, 10.01, 0.0, 0.0, 10.01),
            ("Paris", week_start + timedelta(days=7), 10.01, 5.0, 0.99, -1.0, -5.0),
        ],
    )

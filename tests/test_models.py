"""Tests that models are accurate on holdout data, avoid data leakage and handle dirty input."""

import json
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import islice
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    DAY,
    assert_rows_equal,
    customer,
    make_feed,
    item,
    order,
    refund,
    run_sql,
    read_table_rows,
    write_tables,
)
from tillbook.models.demand import city_demand_forecast
from tillbook.models.recommendations import (
    RANKS_PER_CHUNK,
    Recommender,
    sku_recommendations,
)
from tillbook.models.refund_abuse import refund_abuse_scores, compute_review_yield
from tillbook.models.refund_risk import refund_risk_model
from tillbook.models.repurchase import customer_repurchase_model
from tillbook.models.reserve import refund_reserve_estimate
from tillbook.models.segments import customer_segments
from tillbook.operators.duckdb_sql import SALES_CTES
from tillbook.schemas import REFUND_REVIEWS


@pytest.fixture(params=["dirty_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_holdout_split(data_dir, query, held_out_days=21):
    """Query the `split` CTE: sales with a `cutoff` date and a `known` flag marking training rows."""
    split_sql = f"""
        SELECT *, last_day - {held_out_days} AS cutoff, batch_date <= cutoff AS known
        FROM sales, span"""
    return run_sql(data_dir, f"WITH {SALES_CTES}, split AS ({split_sql}) {query}")[1]


def read_quality_report(output_dir, model_name):
    return json.loads(Path(output_dir, "quality", model_name, "1.json").read_text())


def area_under_roc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_refund_risk(spark, data_dir, output_dir):
    rows = refund_risk_model(spark, data_dir, output_dir).collect()
    holdout_rows = query_holdout_split(
        data_dir, "SELECT order_id, refund_rows > 0 FROM split WHERE NOT known"
    )
    assert_rows_equal([row[:2] for row in rows], holdout_rows)
    _, refunded, risks = zip(*rows)
    assert all(0 <= risk <= 1 for risk in risks)
    auc = area_under_roc(refunded, risks)
    report = read_quality_report(output_dir, "refund_risk")
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.002)
    if len(rows) >= 1000:
        assert auc >= 0.6
        assert np.mean(risks) == pytest.approx(np.mean(refunded), abs=0.05)


def test_repurchase(spark, data_dir, output_dir):
    rows = customer_repurchase_model(spark, data_dir, output_dir).collect()
    query = """
        SELECT customer_id, count(*) FILTER (known), bool_or(NOT known) FROM split
        GROUP BY customer_id HAVING bool_or(known)"""
    assert_rows_equal([row[:3] for row in rows], query_holdout_split(data_dir, query))
    _, _, bought_again, probabilities = zip(*rows)
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert read_quality_report(output_dir, "repurchase")["rows"] == len(rows)
    if len(rows) >= 1000:
        assert area_under_roc(bought_again, probabilities) >= 0.75


def test_demand_forecast(spark, data_dir, output_dir):
    query = """
        SELECT city, day, count(*) FILTER (created_at::DATE = day),
               count(*) FILTER (known AND cutoff - created_at::DATE BETWEEN 0 AND 27) / 28
        FROM (SELECT *, cutoff + unnest(range(1, 15))::INTEGER AS day FROM split)
        WHERE city IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL HAVING bool_or(known)"""
    baseline = query_holdout_split(data_dir, query, held_out_days=14)
    forecast = city_demand_forecast(spark, data_dir, output_dir).collect()
    assert_rows_equal([row[:3] for row in forecast], [row[:3] for row in baseline])
    assert all(0 <= row.forecast_orders < np.inf for row in forecast)
    errors = [
        sum(abs(row[2] - row[3]) for row in rows) for rows in (forecast, baseline)
    ]
    report = read_quality_report(output_dir, "demand")
    assert [report["forecast_error"], report["baseline_error"]] == pytest.approx(errors)
    if report["actual_orders"] >= 2000:
        assert errors[0] < errors[1]


def test_oldest_week_affects_forecast(spark, tmp_path):
    def run_forecast(extra_first_day_orders):
        day_offsets = [0] * extra_first_day_orders + list(range(120))
        orders = [
            order(f"o{n}", item(1, 1), day=DAY + timedelta(offset))
            for n, offset in enumerate(day_offsets)
        ]
        target_dir = tmp_path / str(extra_first_day_orders)
        data_dir = write_tables(
            target_dir, order_feed=make_feed(*orders), customers=[customer("c1")]
        )
        return {
            row.date: row.forecast_orders
            for row in city_demand_forecast(spark, data_dir).collect()
        }

    same_weekday = DAY + timedelta(weeks=16)
    assert run_forecast(30)[same_weekday] > 2 * run_forecast(0)[same_weekday]


def test_refund_reserve(spark, data_dir, tmp_path, output_dir):
    query = """
        SELECT batch_date, count(DISTINCT order_id),
               coalesce(sum(amount) FILTER (is_later IS NOT TRUE), 0),
               coalesce(sum(amount) FILTER (is_later), 0), count(*) FILTER (is_later)
        FROM (SELECT batch_date, order_id, amount,
                     refunds.created_at > last_day + INTERVAL 30 HOUR AS is_later
              FROM split LEFT JOIN refunds USING (order_id))
        GROUP BY batch_date"""
    actuals = query_holdout_split(data_dir, query)
    reserve = refund_reserve_estimate(spark, data_dir, output_dir).collect()
    assert_rows_equal([row[:4] for row in reserve], [row[:4] for row in actuals])
    assert all(-np.inf < row.expected_refunds <= 0 for row in reserve)
    report = read_quality_report(output_dir, "refund_reserve")
    assert report["absolute_error"] == pytest.approx(
        sum(abs(row[3] - row[4]) for row in reserve)
    )
    if sum(row[4] for row in actuals) >= 700:
        assert report["absolute_error"] <= 0.3 * report["later_refunds"]

    last_run = datetime.combine(
        query_holdout_split(data_dir, "SELECT last_day + 1 FROM span")[0][0], time(6)
    )
    train_refunds = [
        row
        for row in read_table_rows(data_dir, "refunds")
        if (row["created_at"] or last_run) <= last_run
    ]
    no_holdout_df = refund_reserve_estimate(
        spark,
        copy_tables_with_overrides(tmp_path / "in", data_dir, refunds=train_refunds),
    )
    assert_rows_equal(no_holdout_df, [(*row[:3], 0.0, row[4]) for row in reserve])


def test_segments(spark, data_dir):
    query = """
        SELECT customer_id, min(last_day - batch_date), count(*), avg(gross),
               count(*) FILTER (channel = 'app') / count(*)
        FROM split GROUP BY customer_id"""
    rows = customer_segments(spark, data_dir).collect()
    assert_rows_equal([row[:5] for row in rows], query_holdout_split(data_dir, query))
    _, recency, orders, gross, app_share, segments = map(np.array, zip(*rows))
    features = np.column_stack(
        [recency, np.log(orders), np.log1p(gross.clip(0)), app_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert distances[np.arange(len(rows)), segments].sum() <= (features**2).sum() / 2


def test_recommendations(spark, data_dir, output_dir):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    recommendations = defaultdict(list)
    query = """
        SELECT customer_id, sku, known FROM split JOIN first_paid_lines USING (order_id)
        WHERE sku IS NOT NULL"""
    for customer_id, sku, is_train in query_holdout_split(data_dir, query):
        (train_skus if is_train else holdout_skus)[customer_id].add(sku)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    ranking = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    bestsellers = {
        c: set(islice((s for s in ranking if s not in train_skus[c]), 10))
        for c in train_skus
    }

    for customer_id, rank, sku in sorted(
        sku_recommendations(spark, data_dir, output_dir).collect()
    ):
        assert (
            sku in buyer_counts
            and sku not in train_skus[customer_id]
            and sku not in recommendations[customer_id]
        )
        recommendations[customer_id].append(sku)
        assert rank == len(recommendations[customer_id])
    assert all(
        len(recommendations[customer_id]) == len(bestsellers[customer_id])
        for customer_id in train_skus
    )
    hits, baseline_hits = (
        sum(len(holdout_skus[c] & set(predicted[c])) for c in train_skus)
        for predicted in (recommendations, bestsellers)
    )
    report = read_quality_report(output_dir, "recommendations")
    assert report == {"hits": hits, "bestseller_hits": baseline_hits}
    if len(train_skus) >= 1000:
        assert hits >= 0.8 * baseline_hits
        assert (
            sum(set(recommendations[c]) != bestsellers[c] for c in train_skus)
            >= len(train_skus) / 4
        )


@pytest.mark.usefixtures("as_if_large")
def test_recommender_splits_skewed_customer_across_partitions(spark):
    skus = [f"s{n:04}" for n in range(12 * RANKS_PER_CHUNK)]
    baskets = [("guest", skus[:-2]), ("other", skus[-2:])]
    model = Recommender.fit(
        spark.createDataFrame(baskets, "customer_id string, skus array<string>")
    )
    ranks_df = model.wanted_ranks(10).filter("customer_id = 'guest'")
    assert ranks_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_rows_equal(
        model.recommend(10).filter("customer_id = 'guest'"),
        [("guest", 1, skus[-2]), ("guest", 2, skus[-1])],
    )


def copy_tables_with_overrides(target_dir, source_dir, **overrides):
    table_names = ("order_feed", "customers", "refunds")
    return write_tables(
        target_dir,
        **{name: read_table_rows(source_dir, name) for name in table_names} | overrides,
    )


@pytest.mark.parametrize(
    ("job", "held_out_days", "outcome"),
    [
        (customer_repurchase_model, 21, ["bought_again"]),
        (city_demand_forecast, 14, ["actual_orders"]),
        (sku_recommendations, 21, []),
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, dirty_dir, tmp_path, job, held_out_days, outcome
):
    orders = read_table_rows(dirty_dir, "order_feed")
    cutoff = max(row["batch_date"] for row in orders) - timedelta(days=held_out_days)
    for row in orders[::2]:
        if row["batch_date"] > cutoff:
            row["payment_status"] = "failed"
    predictions_df = job(
        spark, copy_tables_with_overrides(tmp_path, dirty_dir, order_feed=orders)
    ).drop(*outcome)
    assert_rows_equal(predictions_df, job(spark, dirty_dir).drop(*outcome).collect())


def test_holdout_refunds_do_not_leak_into_risk_scores(spark, dirty_dir, tmp_path):
    risks = dict(refund_risk_model(spark, dirty_dir).drop("refunded").collect())
    refunds = [
        row
        for row in read_table_rows(dirty_dir, "refunds")
        if row["order_id"] not in risks
    ]
    no_holdout_df = refund_risk_model(
        spark, copy_tables_with_overrides(tmp_path, dirty_dir, refunds=refunds)
    )
    assert_rows_equal(
        no_holdout_df, [(order_id, False, risk) for order_id, risk in risks.items()]
    )


def test_abuse_scores_flag_abuser_and_fraud_ring_but_not_legitimate_high_volume_account(
    spark, tmp_path
):
    orders, refunds = [], []

    def add_orders(customer_id, count, refunded_every, refund_amount):
        for i in range(count):
            orders.append(
                order(f"{customer_id}-{i}", item(1, 20), customer=customer_id)
            )
            if i % refunded_every == 0:
                refunds.append(
                    refund(f"r{len(refunds)}", f"{customer_id}-{i}", refund_amount)
                )

    legitimate_ids = [f"honest{n}" for n in range(100)]
    fraud_ring_ids = [f"ring{n}" for n in range(8)]
    for customer_id in legitimate_ids:
        add_orders(customer_id, 10, refunded_every=5, refund_amount=-2)
    for customer_id in fraud_ring_ids:
        add_orders(customer_id, 1, refunded_every=1, refund_amount=-20)
    add_orders("abuser", 6, refunded_every=1, refund_amount=-18)
    add_orders("guest", 1000, refunded_every=4, refund_amount=-2)
    customers = [
        customer(customer_id)
        for customer_id in [*legitimate_ids, "abuser", "guest", None]
    ]
    customers += [
        customer(customer_id, email="same@shop.example")
        for customer_id in fraud_ring_ids
    ]
    refunds += [refund(None, None, -5), refund("r", "guest-1", None)]
    data_dir = write_tables(
        tmp_path, order_feed=make_feed(*orders), customers=customers, refunds=refunds
    )

    review_queue = refund_abuse_scores(spark, data_dir).orderBy("place").collect()
    assert [row.place for row in review_queue] == list(range(1, 112))
    assert [
        (row.subject, row.customer_id, row.accounts, row.main_signal)
        for row in review_queue[:2]
    ] == [
        ("linked_accounts", "ring0", 8, "mostly_refunded"),
        ("account", "abuser", 1, "mostly_refunded"),
    ]
    assert all(
        row.score < 0.5
        for row in review_queue
        if row.customer_id in [*legitimate_ids, "guest"]
    )


def test_review_yield_by_score_band_uses_latest_decided_review_per_account(spark):
    scores = [
        ("account", *id_and_score) for id_and_score in zip("abcd", [0.0, 4.0, 7.9, 7.9])
    ]
    scores.append(("linked_accounts", "b", 9.0))
    next_day = DAY + timedelta(days=1)
    reviews = [
        ("b", next_day, True),
        ("b", DAY, False),
        ("b", next_day, None),
        ("c", DAY, True),
    ]
    reviews += [
        ("c", DAY, False),
        ("a", DAY, None),
        (None, DAY, True),
        ("unknown", DAY, True),
    ]
    bands_df = compute_review_yield(
        spark.createDataFrame(
            scores, "subject string, customer_id string, score double"
        ),
        spark.createDataFrame(
            [(n, *row) for n, row in enumerate(reviews)], REFUND_REVIEWS
        ),
    )
    assert_rows_equal(bands_df, [(0.0, 1, 0, 0, None), (4.0, 3, 2, 1, 0.5)])

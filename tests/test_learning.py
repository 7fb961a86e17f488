"""Evaluate the models against holdout data and simple baselines."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodmark.plans.learning import anomalies, cancellation, forecast, segments
from floodmark.sources.exports import Exports
from tests.support import at, data_dir, frame, query, records, tuples

STARTED_PLANS_SQL = """
    SELECT
        plan_id, product_type, status,
        CASE status WHEN 'cancelled' THEN 1 WHEN 'completed' THEN 0 END AS label,
        label IS NOT NULL AND right(plan_id, 1) IN ('0', '1', '2', '3') AS held_out
    FROM savings_plan WHERE deleted_at IS NULL AND start_date IS NOT NULL
"""
CUSTOMER_FEATURES_SQL = """
    SELECT
        customer_uid,
        count(DISTINCT p.plan_id) AS plans,
        count(*) FILTER (lower(trim(side, ' ')) = 'buy') AS buys,
        count(*) FILTER (lower(trim(side, ' ')) = 'sell') AS sells,
        count(DISTINCT date_trunc('month', txn_timestamp)) AS months
    FROM savings_plan AS p
    LEFT JOIN savings_transaction AS t ON t.plan_id = p.plan_id AND t.deleted_at IS NULL
    WHERE p.deleted_at IS NULL AND customer_uid IS NOT NULL
    GROUP BY ALL ORDER BY customer_uid
"""
DEPOSITS_SQL = """
    SELECT currency, txn_timestamp::DATE AS txn_day, count(*) AS n FROM savings_transaction
    WHERE deleted_at IS NULL AND lower(trim(side, ' ')) = 'buy' AND amount > 0
        AND currency IS NOT NULL AND txn_timestamp IS NOT NULL
    GROUP BY ALL
"""
FIRST_DAY = date(2025, 6, 3)


@pytest.fixture(params=["sample", "awkward", "empty"])
def export(request, awkward_dir, empty_dir):
    """Return ``(is_large, export_dir)``, where ``is_large`` means there is enough data to measure accuracy."""
    export_dirs = {
        "sample": data_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return request.param == "sample", export_dirs[request.param]


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def test_cancellation_model_beats_product_type_baseline(spark, export):
    is_large, export_dir = export
    plans = query(export_dir, STARTED_PLANS_SQL)
    predictions = tuples(cancellation.predict_plan_cancellation(spark, export_dir))
    expected_plans = [
        plan for plan in plans if plan["held_out"] or plan["status"] == "active"
    ]
    assert [row[:2] for row in predictions] == sorted(
        (plan["plan_id"], plan["label"]) for plan in expected_plans
    )
    scores = {plan_id: probability for plan_id, _, probability in predictions}
    assert all(0 <= probability <= 1 for probability in scores.values())
    if not is_large:
        return
    training_plans = [
        plan for plan in plans if plan["label"] is not None and not plan["held_out"]
    ]
    holdout_plans = [plan for plan in plans if plan["held_out"]]

    def get_cancellation_rate(product_type):
        product_plans = [
            plan for plan in training_plans if plan["product_type"] == product_type
        ] or training_plans
        return np.mean([plan["label"] for plan in product_plans])

    labels = [plan["label"] for plan in holdout_plans]
    baseline_auc = area_under_curve(
        [get_cancellation_rate(plan["product_type"]) for plan in holdout_plans], labels
    )
    model_auc = area_under_curve(
        [scores[plan["plan_id"]] for plan in holdout_plans], labels
    )
    assert model_auc >= baseline_auc + 0.02


def test_features_ignore_transactions_after_thirty_days(spark):
    plans = [{"plan_id": plan_id, "start_date": date(2025, 1, 1)} for plan_id in "abc"]
    timestamps = {"b": at("2025-01-31T00:00:00"), "c": at("2025-01-30T23:59:59")}
    buys = [
        {"plan_id": plan_id, "side": "buy", "txn_timestamp": timestamp}
        for plan_id, timestamp in timestamps.items()
    ]
    features_df = cancellation.build_plan_features(
        frame(spark, "savings_plan", *plans), frame(spark, "savings_transaction", *buys)
    )
    no_buys, after_cutoff, before_cutoff = (
        row.features for row in features_df.sort("plan_id").collect()
    )
    assert no_buys == after_cutoff != before_cutoff


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    exports = Exports(spark, data_dir("sf0.01"))
    features_df = cancellation.build_plan_features(
        exports.plans(), exports.transactions()
    )
    flipped_label = F.when(cancellation.is_holdout(), 1 - F.col("label")).otherwise(
        F.col("label")
    )
    model = cancellation.train_model(features_df, str(tmp_path / "model"))
    flipped_model = cancellation.train_model(
        features_df.withColumn("label", flipped_label), str(tmp_path / "other")
    )
    assert model.coefficients.toArray() == pytest.approx(
        flipped_model.coefficients.toArray()
    )


def test_segments_have_lower_inertia_than_buy_count_quintiles(spark, export):
    is_large, export_dir = export
    rows = tuples(segments.segment_savers(spark, export_dir))
    assert [row[:5] for row in rows] == [
        tuple(row.values()) for row in query(export_dir, CUSTOMER_FEATURES_SQL)
    ]
    assert {row[5] for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})
    if not is_large:
        return
    rows.sort(key=lambda row: (row[2], row[0]))
    points = np.log1p([row[1:5] for row in rows])
    points, assignments = points / points.std(axis=0), np.array(
        [row[5] for row in rows]
    )
    clusters = [points[assignments == segment] for segment in range(5)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    nearest_centroids = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    assert (nearest_centroids == assignments).mean() >= 0.95
    assert compute_inertia(clusters) <= 0.9 * compute_inertia(np.array_split(points, 5))


def test_segmentation_raises_when_not_converged(spark):
    features_df = spark.range(500).select(
        *(
            (F.abs(F.hash("id", F.lit(name))) % 50).alias(name)
            for name in segments.FEATURE_COLUMNS
        )
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.assign_segments(features_df, most_passes=2)


def test_forecast_beats_trailing_mean_baseline(spark, export):
    is_large, export_dir = export
    deposit_counts = defaultdict(dict)
    for row in query(export_dir, DEPOSITS_SQL):
        deposit_counts[row["currency"]][(row["txn_day"] - FIRST_DAY).days] = row["n"]
    rows = tuples(forecast.forecast_daily_deposits(spark, export_dir))
    assert [row[:3] for row in rows] == [
        (currency, FIRST_DAY + timedelta(day), counts.get(day, 0))
        for currency, counts in sorted(deposit_counts.items())
        for day in range(28)
        if min(counts) < 0
    ]
    assert all(0 <= row[3] < math.inf for row in rows)
    high_volume_currencies = [
        currency
        for currency, counts in deposit_counts.items()
        if sum(counts.get(day, 0) for day in range(28)) >= 2800
    ]
    assert bool(high_volume_currencies) == is_large
    for currency in high_volume_currencies:
        trailing_mean = (
            sum(deposit_counts[currency].get(day, 0) for day in range(-28, 0)) / 28
        )
        actual, predicted = np.array([row[2:] for row in rows if row[0] == currency]).T
        assert abs(actual - predicted).sum() <= 0.9 * abs(actual - trailing_mean).sum()


def test_forecast_is_robust_to_launches_and_level_shifts(spark):
    scenarios = {
        "young": lambda day: 200 * (day >= -35),
        "launched midweek": lambda day: 200 * (day >= -31),
        "ten days old": lambda day: 200 * (day >= -10),
        "tried once before its launch": lambda day: 200 * (day >= -35)
        + 5 * (day == -300),
        "stepped up": lambda day: 300 if day >= -42 else 100,
        "stepped down": lambda day: 150 if day >= -35 else 450,
        "growing": lambda day: 400 + day,
    }
    weekly_seasonality = [1.3, 1.1, 1.0, 1.0, 1.3, 0.7, 0.6]
    rng = np.random.default_rng(0)
    counts = {
        (name, day): int(rng.poisson(level_fn(day) * weekly_seasonality[day % 7]))
        for name, level_fn in scenarios.items()
        for day in range(-364, 28)
    }
    daily_rows = [
        (name, FIRST_DAY + timedelta(day), count)
        for (name, day), count in counts.items()
    ]
    deposits_df = frame(
        spark, "currency string, day date, n int", *daily_rows
    ).selectExpr(
        "currency",
        "timestamp(day) txn_timestamp",
        "'buy' side",
        "NULL deleted_at",
        "explode(array_repeat(1,n)) amount",
    )
    rows = tuples(forecast.forecast(deposits_df, FIRST_DAY))
    for name in scenarios:
        recent, actual = (
            np.array([counts[name, start + day] for day in range(28)])
            for start in (-28, 0)
        )
        predicted = [row[2] for row in rows if row[0] == name]
        assert (
            abs(actual - predicted).sum() <= 0.9 * abs(actual - recent.mean()).sum()
        ), name
    last_six_months_df = deposits_df.where(
        F.col("txn_timestamp") >= F.lit(FIRST_DAY - timedelta(182))
    )
    assert tuples(forecast.forecast(last_six_months_df, FIRST_DAY)) != rows


def test_future_data_does_not_leak_into_forecast(spark):
    transactions_df = Exports(spark, data_dir("sf0.01")).transactions()
    history_df = transactions_df.where(
        F.col("txn_timestamp") < at("2025-06-03T00:00:00")
    )
    assert tuples(forecast.forecast(transactions_df, FIRST_DAY)) == tuples(
        forecast.forecast(history_df, FIRST_DAY)
    )


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(2)

    def make_transaction(
        txn_id, customer, amount_multiplier=1, hour_offset=0, currency=None
    ):
        return {
            "txn_id": txn_id,
            "plan_id": str(customer),
            "amount": Decimal(
                rng.randint(80, 120) * (customer + 1) * amount_multiplier
            ),
            "currency": currency or ["QRN", "VLT"][customer % 2],
            "txn_timestamp": at("2025-01-01T07:00:00")
            + timedelta(hours=customer + hour_offset),
        }

    normal_txns = [
        make_transaction(f"usual {customer} {n}", customer)
        for customer in range(10)
        for n in range(40)
    ]
    anomalous_txns = [
        make_transaction("amount", 0, amount_multiplier=9),
        make_transaction("time", 1, hour_offset=8),
        make_transaction("currency", 4, currency="VLT"),
    ]
    plans = [
        {"plan_id": str(customer), "customer_uid": f"c{customer}"}
        for customer in range(10)
    ]
    scores_df = anomalies.compute_anomaly_scores(
        frame(spark, "savings_transaction", *normal_txns, *anomalous_txns),
        frame(spark, "savings_plan", *plans),
    )
    top_scores_df = scores_df.orderBy(F.desc("score")).limit(3)
    assert tuples(top_scores_df, "txn_id", "main_reason") == [
        (reason, reason) for reason in ("amount", "currency", "time")
    ]


def test_every_transaction_with_customer_gets_finite_score(spark, export):
    _, export_dir = export
    sql = """
        SELECT txn_id FROM savings_transaction AS t JOIN savings_plan USING (plan_id)
        WHERE t.deleted_at IS NULL AND customer_uid IS NOT NULL
    """
    scores = records(anomalies.score_unusual_transactions(spark, export_dir))
    assert sorted(row["txn_id"] for row in scores) == sorted(
        row["txn_id"] for row in query(export_dir, sql)
    )
    assert all(0 <= row["score"] < math.inf for row in scores)

"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from floodmark.plans.estimates import sketches
from tests.support import data_dir, query, records, tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir):
    return {"sample": data_dir("sf0.1"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def test_active_customer_estimates_are_within_tolerance(spark, folder):
    exact_rows = query(
        folder,
        """
        SELECT grain, period_start, count(txn_id) AS n, count(DISTINCT customer_uid) AS customers
        FROM (
            SELECT txn_id, customer_uid, unnest(['day', 'month', 'all']) AS grain, unnest([
                txn_timestamp::DATE, date_trunc('month', txn_timestamp)::DATE, NULL
            ]) AS period_start
            FROM savings_transaction AS t JOIN savings_plan USING (plan_id)
            WHERE t.deleted_at IS NULL AND txn_timestamp IS NOT NULL AND customer_uid IS NOT NULL
            UNION ALL SELECT NULL, NULL, 'all', NULL
        )
        GROUP BY ALL
        ORDER BY grain, period_start
        """,
    )
    estimates = tuples(sketches.approx_active_savers(spark, folder))
    assert [row[:3] for row in estimates] == [
        tuple(row.values())[:3] for row in exact_rows
    ]
    for estimate, row in zip(estimates, exact_rows):
        assert estimate[3] == pytest.approx(row["customers"], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sql = """
        SELECT currency, list(amount ORDER BY amount) AS amounts FROM savings_transaction
        WHERE deleted_at IS NULL AND amount IS NOT NULL GROUP BY currency
    """
    amounts_by_currency = {
        row["currency"]: row["amounts"] for row in query(folder, sql)
    }
    estimates = records(sketches.approx_amount_quantiles(spark, folder))
    assert len(estimates) == 4 * len(amounts_by_currency)
    for row in estimates:
        amounts = amounts_by_currency[row["currency"]]
        estimate = row["amount_estimate"]
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        target_rank = len(amounts) * row["pct"] / 100
        tolerance = len(amounts) / 1000 + 1
        assert row["txn_count"] == len(amounts)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_quantiles_distinguish_amounts_beyond_double_precision(spark):
    count = 500_000
    min_amount = Decimal("99999999999900.0001")
    amount = (F.lit(min_amount) + F.col("id") * Decimal("0.0001")).cast("decimal(18,4)")
    columns = {"amount": amount, "currency": F.lit("QRN"), "deleted_at": F.lit(None)}
    for row in records(
        sketches.estimate_amount_quantiles(spark.range(count).withColumns(columns))
    ):
        rank = int((row["amount_estimate"] - min_amount) * 10_000) + 1
        assert rank == pytest.approx(count * row["pct"] / 100, abs=count / 1000)


def assert_finds_hot_plans(hot_plans, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row["plan_id"]: row["txn_estimate"] for row in hot_plans}
    assert {
        plan_id for plan_id, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    assert all(row["total_count"] == total for row in hot_plans)
    for plan_id, estimate in estimates.items():
        assert (
            exact_counts[plan_id] >= 0.0025 * total
            and abs(estimate - exact_counts[plan_id]) <= 0.001 * total
        )


def test_finds_hot_plans(spark, folder):
    sql = "SELECT plan_id, count(*) AS n FROM savings_transaction WHERE plan_id NOTNULL GROUP BY ALL"
    exact_counts = {row["plan_id"]: row["n"] for row in query(folder, sql)}
    assert_finds_hot_plans(
        records(sketches.approx_hot_plans(spark, folder)), exact_counts
    )


def test_finds_hot_plans_when_cardinality_exceeds_sketch_capacity(spark):
    plan_id_expr = """
        CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 3 = 0 THEN 'pooled'
        WHEN id % 500 = 1 THEN 'too few' ELSE string(id) END AS plan_id
    """
    transactions_df = spark.range(300_000).selectExpr(plan_id_expr)
    exact_counts = dict(tuples(transactions_df.groupBy("plan_id").count()))
    assert_finds_hot_plans(
        records(sketches.find_hot_plans(transactions_df)), exact_counts
    )

"""Example-based tests for the reports with the most error-prone business rules."""

from datetime import date, timedelta
from decimal import Decimal

from floodmark.plans.reports.balances import fifo_matches, monthly_balances
from floodmark.plans.reports.customers import transaction_velocity
from floodmark.plans.reports.portfolio import compute_adherence, open_plans
from tests.support import at, frame, tuples

START = at("2025-01-31T06:00:00")
DAY = timedelta(days=1)


def transactions(spark, *rows):
    """Build a DataFrame of one plan's transactions from (id, side, amount, offset from ``START``) tuples."""
    columns = ("txn_id", "side", "amount", "txn_timestamp", "plan_id")
    values = [
        (txn_id, side, Decimal(amount), START + offset, "p")
        for txn_id, side, amount, offset in rows
    ]
    return frame(
        spark, "savings_transaction", *(dict(zip(columns, row)) for row in values)
    )


def test_fifo_matches_sells_to_oldest_buys_including_future_buys(spark):
    transactions_df = transactions(
        spark,
        ("b1", "buy", 10, 0 * DAY),
        ("s1", "sell", 4, 1 * DAY),
        ("s2", "sell", 6, 2 * DAY),
        ("s3", "sell", 9, 3 * DAY),
        ("b2", "buy", 5, 4 * DAY),
        ("b3", "buy", 1, 4 * DAY),
        ("s4", "sell", 1, 5 * DAY),
    )
    matches_df = fifo_matches(transactions_df).selectExpr(
        "*", "held_micros div 86400000000 AS held_days"
    )
    assert tuples(
        matches_df, "sell_txn_id", "buy_txn_id", "matched_amount", "held_days"
    ) == [
        ("s1", "b1", 4, 1),
        ("s2", "b1", 6, 2),
        ("s3", "b2", 5, -1),
        ("s3", "b3", 1, -1),
    ]


def test_velocity_window_includes_ties_and_excludes_rows_exactly_24h_older(spark):
    transactions_df = transactions(
        spark,
        ("a", "buy", 1, 0 * DAY),
        ("b", "sell", -2, DAY - timedelta(microseconds=1)),
        ("c", "buy", 4, DAY),
        ("d", "fee", 8, DAY),
    )
    plans_df = frame(spark, "savings_plan", {"plan_id": "p", "customer_uid": "u"})
    assert tuples(
        transaction_velocity(transactions_df, plans_df),
        "txn_id",
        "count_24h",
        "amount_24h",
    ) == [
        ("a", 1, 1),
        ("b", 2, 3),
        ("c", 3, 14),
        ("d", 3, 14),
    ]


def test_balance_carries_forward_through_inactive_months(spark):
    transactions_df = transactions(
        spark,
        ("a", "buy", 5, 0 * DAY),
        ("b", "sell", 7, 29 * DAY),
        ("c", "buy", 1, 90 * DAY),
    )
    balances_df = monthly_balances(transactions_df, reporting_date=date(2025, 5, 1))
    assert tuples(balances_df, "month_start", "movement_count", "closing_balance") == [
        (date(2025, 1, 1), 1, 5),
        (date(2025, 2, 1), 0, 5),
        (date(2025, 3, 1), 1, -2),
        (date(2025, 4, 1), 0, -2),
    ]


def test_monthly_periods_realign_to_start_day_after_short_month(spark):
    plans_df = frame(
        spark,
        "savings_plan",
        {"plan_id": "p", "frequency": "Monthly", "start_date": START.date()},
    )
    # February 27 is still in the first period, and March 30 in the second.
    deposits_df = transactions(
        spark, ("a", "buy", 1, 27 * DAY), ("b", "buy", 1, 58 * DAY)
    )
    report_df = compute_adherence(
        plans_df, deposits_df, reporting_date=date(2025, 4, 30)
    )
    assert tuples(report_df) == [("p", "monthly", 3, 2, date(2025, 3, 31))]


def test_excludes_days_without_open_plans(spark):
    day_ranges = [(1, 2), (2, 2), (4, 3), (5, None)]
    plan_rows = [
        {"start_date": date(2025, 1, start), "end_date": end and date(2025, 1, end)}
        for start, end in day_ranges
    ]
    daily_df = open_plans(
        frame(spark, "savings_plan", *plan_rows), last_day=date(2025, 1, 6)
    )
    counts_df = daily_df.selectExpr(
        "day(calendar_day)", "open_count", "started_count", "ending_count"
    )
    assert tuples(counts_df) == [(1, 1, 1, 0), (2, 2, 1, 2), (5, 1, 1, 0), (6, 1, 0, 0)]

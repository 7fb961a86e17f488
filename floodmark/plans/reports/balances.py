"""Current, running and month-end plan balances, and FIFO matching of sells to buys."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import EXPORT_DATE
from floodmark.functions.columns import coalesce_zero, present
from floodmark.functions.money import (
    bought,
    difference,
    is_buy,
    is_live,
    is_balance_movement,
    signed_amount,
    sold,
    total,
)
from floodmark.functions.times import micros_between, truncate_to_month
from floodmark.operators.ordered import OrderedGroups, last_non_null, running_total
from floodmark.operators.periods import cumulative_sum, fill_gaps
from floodmark.sources.exports import Exports

# A plan has one account per currency, with entries ordered by timestamp and then by ID.
ACCOUNT_KEY = ("plan_id", "currency")
ENTRY_ORDER = ("txn_timestamp", "txn_id")


def current_balances(plans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return account balances for non-deleted plans. A plan with no movements gets one row of zeros."""
    account_totals = (
        transactions.where(is_balance_movement())
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("movement_count"),
            bought(),
            sold(),
            F.max("txn_timestamp").alias("last_txn_at"),
        )
    )
    return (
        plans.where(is_live())
        .join(account_totals, "plan_id", "left")
        .select(
            *ACCOUNT_KEY,
            "customer_uid",
            "product_type",
            *(
                coalesce_zero(name).alias(name)
                for name in ("movement_count", "bought", "sold")
            ),
            difference("bought", "sold").alias("balance"),
            "last_txn_at",
        )
    )


def build_account_statements(transactions: DataFrame) -> DataFrame:
    """Return each timestamped movement with its entry number and running balance in its account."""
    entries = transactions.where(
        is_balance_movement() & present("txn_timestamp")
    ).select(*ACCOUNT_KEY, *ENTRY_ORDER, signed_amount().alias("signed_amount"))
    ordered_entries = OrderedGroups.of(entries, ACCOUNT_KEY, ENTRY_ORDER).add(
        entry_no=running_total(F.lit(1)),
        balance_after=running_total(F.col("signed_amount")),
    )
    return ordered_entries.frame().select(
        "txn_id",
        *ACCOUNT_KEY,
        "txn_timestamp",
        "entry_no",
        "signed_amount",
        F.col("balance_after").cast("decimal(38,4)"),
    )


def monthly_balances(transactions: DataFrame, reporting_date: date) -> DataFrame:
    """Return each account's monthly balances from its first movement to ``reporting_date`` (exclusive)."""
    monthly_totals = (
        transactions.where(
            is_balance_movement() & (F.col("txn_timestamp") < F.lit(reporting_date))
        )
        .groupBy(*ACCOUNT_KEY, truncate_to_month("txn_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("movement_count"),
            total(signed_amount()).alias("net_amount"),
        )
        .withColumn(
            "closing_balance", cumulative_sum("net_amount", ACCOUNT_KEY, "month_start")
        )
    )
    gap_filled = fill_gaps(
        monthly_totals,
        ACCOUNT_KEY,
        "month_start",
        "month",
        reporting_date - timedelta(days=1),
    )
    zero_filled_columns = {
        name: F.when(F.col("is_gap"), 0).otherwise(F.col(name))
        for name in ("movement_count", "net_amount")
    }
    return gap_filled.withColumns(zero_filled_columns).drop("is_gap")


def fifo_matches(transactions: DataFrame) -> DataFrame:
    """Match each sell to the buy lots it consumes, first in, first out (FIFO).

    Within an account, each buy or sell maps to an interval of its side's running total. A sell
    matches a buy where their intervals overlap. Every overlap begins at the start of an interval,
    so a single sweep over the start points finds all matches without a pairwise join.
    """
    is_buy_side = F.col("is_buy")
    amount = F.col("amount")
    lots = transactions.where(
        is_balance_movement() & present("txn_timestamp") & (amount > 0)
    ).select(*ACCOUNT_KEY, *ENTRY_ORDER, "amount", "rate", is_buy().alias("is_buy"))
    ordered_lots = OrderedGroups.of(lots, ACCOUNT_KEY, ENTRY_ORDER).add(
        bought=running_total(coalesce_zero(F.when(is_buy_side, amount))),
        sold=running_total(coalesce_zero(F.when(~is_buy_side, amount))),
    )
    interval_end = F.when(is_buy_side, F.col("bought")).otherwise(F.col("sold"))
    intervals = ordered_lots.frame().select(
        *ACCOUNT_KEY,
        "is_buy",
        (interval_end - amount).alias("start"),
        F.struct(*ENTRY_ORDER, "rate", interval_end.alias("end")).alias("lot"),
    )
    candidate_matches = ordered_lots.reorder(intervals, ["start", "is_buy"]).add(
        buy=last_non_null(F.when(is_buy_side, F.col("lot"))),
        sell=last_non_null(F.when(~is_buy_side, F.col("lot"))),
    )
    overlap = F.least("buy.end", "sell.end") - F.col("start")
    return (
        candidate_matches.where(present("buy", "sell") & (overlap > 0))
        .frame()
        .select(*_fifo_match_columns(overlap))
    )


def _fifo_match_columns(overlap: Column) -> list[Column | str]:
    return [
        F.col("sell.txn_id").alias("sell_txn_id"),
        F.col("buy.txn_id").alias("buy_txn_id"),
        *ACCOUNT_KEY,
        overlap.cast("decimal(18,4)").alias("matched_amount"),
        F.col("buy.rate").alias("buy_rate"),
        F.col("sell.rate").alias("sell_rate"),
        micros_between("buy.txn_timestamp", "sell.txn_timestamp").alias("held_micros"),
    ]


def plan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current balance (buys minus sells) of every non-deleted plan, per currency.

    Soft-deleted transactions and sides other than buy and sell are excluded. A plan with no
    movements is listed once, with zeros.
    """
    exports = Exports(spark, data_dir)
    return current_balances(exports.plans(), exports.transactions())


def running_plan_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a statement per plan and currency, listing every buy and sell with its running balance.

    Entries are numbered by timestamp, then by ID. The pooled plan's statement is computed in slices.
    """
    return build_account_statements(Exports(spark, data_dir).transactions())


def month_end_balances(
    spark: SparkSession, data_dir: str, reporting_date: date = EXPORT_DATE
) -> DataFrame:
    """Return the monthly closing balance of every plan and currency, for trend reports.

    Each account has a row for every month from its first movement until ``reporting_date``; months
    with no activity carry the previous balance forward.
    """
    return monthly_balances(Exports(spark, data_dir).transactions(), reporting_date)


def match_sells_to_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sells to buys in FIFO order, as the basis for realized gains and holding periods.

    Returns one row per matched pair. A sell may match later buys, which yields a negative holding
    period. Unmatched amounts are omitted.
    """
    return fifo_matches(Exports(spark, data_dir).transactions())

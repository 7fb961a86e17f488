"""Customer reports: summaries, top savers, transaction velocity and cohort retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodmark.functions.columns import code, coalesce_zero, present
from floodmark.functions.money import (
    is_deposit,
    is_live,
    is_balance_movement,
    signed_amount,
    total,
)
from floodmark.functions.times import (
    to_micros,
    truncate_to_month,
    calendar_months_between,
)
from floodmark.operators.keyed import join_dimension
from floodmark.operators.ordered import OrderedGroups, running_total
from floodmark.plans.marts.models import Models
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize


def with_customer(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add ``customer_uid`` by joining on ``plan_id``, dropping rows with no matching plan or owner."""
    owners = plans.where(present("customer_uid")).select("plan_id", "customer_uid")
    return join_dimension(df, owners, "plan_id", how="inner")


def user_summaries(models: Models) -> DataFrame:
    """Return one summary row per user. Users sharing a business key each get that key's full metrics."""
    plan_counts = (
        models.plans.where(is_live())
        .groupBy(F.col("customer_uid").alias("uid"))
        .agg(
            F.count("*").alias("plan_count"),
            F.count_if(code("status") == "active").alias("active_plan_count"),
        )
    )
    plan_activity = (
        models.transactions.where(is_live())
        .groupBy("plan_id", "currency")
        .agg(
            F.count("*").alias("txn_count"),
            F.min("txn_timestamp").alias("first_txn_at"),
            F.max("txn_timestamp").alias("last_txn_at"),
        )
    )
    customer_activity = (
        with_customer(plan_activity, models.plans)
        .groupBy(F.col("customer_uid").alias("uid"))
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("currency").alias("currency_count"),
            F.min("first_txn_at").alias("first_txn_at"),
            F.max("last_txn_at").alias("last_txn_at"),
        )
    )
    users = models.users.select("user_id", "uid", "state")
    count_columns = ["plan_count", "active_plan_count", "txn_count", "currency_count"]
    return join_dimension(
        users, plan_counts.join(customer_activity, "uid", "full"), "uid"
    ).select(
        *users.columns,
        *(coalesce_zero(name).alias(name) for name in count_columns),
        "first_txn_at",
        "last_txn_at",
    )


def top_savers(models: Models, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by net savings for each state and currency.

    Spark optimizes the rank filter into a window group limit, so each task emits only its local top N.
    """
    plan_balances = (
        models.transactions.where(is_balance_movement() & present("currency"))
        .groupBy("plan_id", "currency")
        .agg(F.sum(signed_amount()).alias("net_amount"))
    )
    savings = (
        with_customer(plan_balances, models.plans)
        .groupBy(F.col("customer_uid").alias("uid"), "currency")
        .agg(total("net_amount", scale=2).alias("net_amount"))
    )
    states = models.customers.where(present("state")).select("uid", "state")
    rank_window = Window.partitionBy("state", "currency").orderBy(
        F.desc("net_amount"), "uid"
    )
    return (
        join_dimension(savings, states, "uid", how="inner")
        .select(
            "state",
            "currency",
            F.row_number().over(rank_window).alias("place"),
            "uid",
            "net_amount",
        )
        .where(F.col("place") <= top_n)
    )


def retention(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute depositor retention by cohort (month of first deposit) and months elapsed.

    Each partition of both windows has at most one row per calendar month.
    """
    month = truncate_to_month("txn_timestamp").alias("month")
    plan_months = transactions.where(is_deposit()).select("plan_id", month).distinct()
    active_months = (
        with_customer(plan_months, plans).select("customer_uid", "month").distinct()
    )
    cohort_size = F.max("active_count").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_uid"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_count"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_count",
        )
        .withColumn("retention", F.col("active_count") / F.col("cohort_size"))
    )


def transaction_velocity(
    transactions: DataFrame, plans: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute each transaction's trailing count and volume over ``lookback``, per customer and currency.

    A sliding window frame would recompute the sum for every row, so this uses a running total.
    Each transaction is added at its timestamp and subtracted ``lookback`` later. Its total is read
    after all additions and subtractions at its timestamp have been applied.
    """
    group_keys = ["customer_uid", "currency"]
    customer_txns = with_customer(
        transactions.where(is_live() & present("txn_timestamp")), plans
    )
    # Materialize the expensive join, because ordering scans its input more than once.
    customer_txns = materialize(
        customer_txns.select(*group_keys, "txn_id", "txn_timestamp", "amount"), "dated"
    ).rows
    txn_micros = F.unix_micros("txn_timestamp")
    abs_amount = coalesce_zero(F.abs("amount"))

    def make_event(event_time: Column, sign: int) -> Column:
        return F.struct(
            event_time.alias("at"),
            F.lit(sign == 0).alias("reads"),
            F.lit(sign).alias("sign"),
        )

    deltas = F.array(
        make_event(txn_micros, 1),
        make_event(txn_micros, 0),
        make_event(txn_micros + to_micros(lookback), -1),
    )
    events = customer_txns.select(
        *group_keys, "txn_id", abs_amount.alias("size"), F.inline(deltas)
    )
    totals = OrderedGroups.of(events, group_keys, ["at", "reads", "txn_id"]).add(
        count_24h=running_total(F.col("sign")),
        amount_24h=running_total((F.col("sign") * F.col("size")).cast("decimal(18,4)")),
    )
    return (
        totals.frame()
        .where("reads")
        .select(
            "txn_id",
            *group_keys,
            F.timestamp_micros("at").alias("txn_timestamp"),
            "count_24h",
            F.col("amount_24h").cast("decimal(38,4)"),
        )
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's plan counts, transaction count and first and last transaction times.

    Soft-deleted plans and transactions are not counted, but live transactions on a soft-deleted
    plan are.
    """
    return user_summaries(Models(Exports(spark, data_dir)))


def top_savers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by net savings (buys minus sells) for each state and currency.

    Ties are broken by ascending business key. Customers without a known state are excluded.
    """
    return top_savers(Models(Exports(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customers grouped by the month of their first deposit.

    Returns one row per cohort and month in which any member deposited, with the share that did.
    """
    exports = Exports(spark, data_dir)
    return retention(exports.transactions(), exports.plans())


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trailing 24-hour count and volume at each transaction, for velocity limit checks.

    Both cover the owner's live transactions in that currency across all plans, using absolute amounts.
    The window includes transactions with the same timestamp and excludes those exactly 24 hours older.
    """
    exports = Exports(spark, data_dir)
    return transaction_velocity(exports.transactions(), exports.plans())

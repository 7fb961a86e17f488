"""Plan portfolio reports: open plans, contribution adherence and dormancy."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodmark.datasets import EXPORT_DATE
from floodmark.functions.columns import code, coalesce_zero, present
from floodmark.functions.money import is_deposit, is_live, total
from floodmark.functions.times import calendar_months_between
from floodmark.operators.periods import cumulative_sum, fill_gaps
from floodmark.sources.exports import Exports


def period_start(period: Column) -> Column:
    """Return the first day of a plan's period, where period 0 begins on ``start_date``."""
    return (
        F.when(F.col("frequency") == "daily", F.date_add("start_date", period))
        .when(F.col("frequency") == "weekly", F.date_add("start_date", period * 7))
        .otherwise(F.add_months("start_date", period))
    )


def period_index(day: Column) -> Column:
    """Return the index of the plan period containing ``day``; negative before the plan starts."""
    days = F.datediff(day, "start_date")
    months = calendar_months_between("start_date", day)
    return (
        F.when(F.col("frequency") == "daily", days)
        .when(F.col("frequency") == "weekly", F.floor(days / 7).cast("int"))
        .otherwise(months - (F.add_months("start_date", months) > day).cast("int"))
    )


def compute_adherence(
    plans: DataFrame, transactions: DataFrame, reporting_date: date
) -> DataFrame:
    """Count due and paid periods per scheduled plan, without generating a row for each period."""
    period = F.col("period")
    due_count = F.col("due_count")
    elapsed_periods = period_index(F.least("end_date", F.lit(reporting_date)))
    schedules = (
        plans.withColumn("frequency", code("frequency"))
        .where(
            is_live()
            & present("start_date")
            & F.col("frequency").isin("daily", "weekly", "monthly")
        )
        .select(
            "plan_id",
            "frequency",
            "start_date",
            F.greatest(elapsed_periods, F.lit(0)).alias("due_count"),
        )
    )
    # Deduplicate deposits so that each plan has at most one row per calendar day.
    day = F.to_date("txn_timestamp").alias("day")
    deposit_days = transactions.where(is_deposit()).select("plan_id", day).distinct()
    period_window = Window.partitionBy("plan_id").orderBy(period.asc_nulls_last())
    adherence = (
        schedules.join(deposit_days, "plan_id", "left")
        .withColumn("period", period_index(F.col("day")))
        .withColumn("period", F.when((period >= 0) & (period < due_count), period))
        .withColumn(
            "nth_paid", F.when(period.isNotNull(), F.dense_rank().over(period_window))
        )
        .groupBy(*schedules.columns)
        .agg(
            coalesce_zero(F.max("nth_paid")).alias("paid_count"),
            # If period n has rank n + 1 among paid periods, no earlier period was missed.
            coalesce_zero(
                F.max(F.when(F.col("nth_paid") == period + 1, period + 1))
            ).alias("unbroken"),
        )
    )
    first_missed = F.when(
        F.col("unbroken") < due_count, period_start(F.col("unbroken"))
    )
    counts = [F.col(name).cast("bigint") for name in ("due_count", "paid_count")]
    return adherence.select(
        "plan_id", "frequency", *counts, first_missed.alias("first_missed_date")
    )


def open_plans(plans: DataFrame, last_day: date) -> DataFrame:
    """Aggregate open plans per day and product using a running total of start and end events."""
    start = F.col("start_date")
    end = F.col("end_date")
    valid_plans = plans.where(
        is_live() & present("start_date") & (end.isNull() | (end >= start))
    )
    events = valid_plans.unpivot(
        ["product_type", "amount"], [start, end], "event", "calendar_day"
    )
    is_start = F.col("event") == "start_date"
    amount = F.col("amount")

    def zero_if_gap(name: str) -> Column:
        return F.when(F.col("is_gap"), 0).otherwise(F.col(name))

    def compute_closing_total(measure: str) -> Column:
        net_change = F.col(f"started_{measure}") - F.col(f"ending_{measure}")
        return cumulative_sum(net_change, ["product_type"], "calendar_day")

    daily_totals = (
        events.where(F.col("calendar_day") <= F.lit(last_day))
        .groupBy("product_type", "calendar_day")
        .agg(
            F.count_if(is_start).alias("started_count"),
            F.count_if(~is_start).alias("ending_count"),
            total(F.when(is_start, amount)).alias("started_amount"),
            total(F.when(~is_start, amount)).alias("ending_amount"),
        )
        .withColumns(
            {
                "count_after": compute_closing_total("count"),
                "amount_after": compute_closing_total("amount"),
            }
        )
    )
    return (
        fill_gaps(daily_totals, ["product_type"], "calendar_day", "day", last_day)
        .select(
            "calendar_day",
            "product_type",
            (F.col("count_after") + zero_if_gap("ending_count")).alias("open_count"),
            zero_if_gap("started_count").alias("started_count"),
            zero_if_gap("ending_count").alias("ending_count"),
            (F.col("amount_after") + zero_if_gap("ending_amount")).alias("open_amount"),
        )
        .where(F.col("open_count") > 0)
    )


def idle_plans(
    plans: DataFrame,
    transactions: DataFrame,
    reporting_date: date,
    min_idle_days: int = 90,
) -> DataFrame:
    """Return active plans whose last transaction (or start date, if none) is at least ``min_idle_days`` old."""
    last_activity = (
        transactions.where(is_live() & (F.col("txn_timestamp") < F.lit(reporting_date)))
        .groupBy("plan_id")
        .agg(F.max("txn_timestamp").alias("last_txn_at"))
    )
    idle_days = F.datediff(
        F.lit(reporting_date), F.coalesce(F.to_date("last_txn_at"), "start_date")
    )
    return (
        plans.where(is_live() & (code("status") == "active"))
        .join(last_activity, "plan_id", "left")
        .select(
            "plan_id",
            "customer_uid",
            "product_type",
            "last_txn_at",
            idle_days.alias("idle_days"),
        )
        .where(F.col("idle_days") >= min_idle_days)
    )


def contribution_adherence(
    spark: SparkSession, data_dir: str, reporting_date: date = EXPORT_DATE
) -> DataFrame:
    """Check whether daily, weekly and monthly plans receive contributions on schedule.

    A period is due once it has ended, within the plan's term and by ``reporting_date``, and paid
    if it contains a deposit. Returns one row per live plan with such a schedule, including the
    start date of its first unpaid period.
    """
    exports = Exports(spark, data_dir)
    return compute_adherence(exports.plans(), exports.transactions(), reporting_date)


def open_plans_per_day(
    spark: SparkSession, data_dir: str, reporting_date: date = EXPORT_DATE
) -> DataFrame:
    """Report portfolio size over time: open, starting and ending plans per day and product.

    A live plan is open from its start date through its end date, if any, regardless of status.
    The report ends on the day before ``reporting_date``.
    """
    return open_plans(
        Exports(spark, data_dir).plans(), reporting_date - timedelta(days=1)
    )


def dormant_plans(
    spark: SparkSession, data_dir: str, reporting_date: date = EXPORT_DATE
) -> DataFrame:
    """List active plans that have been idle for 90 days or more, for follow-up.

    Idle time is measured from the last live transaction before ``reporting_date``, or from the
    start date if there was none.
    """
    exports = Exports(spark, data_dir)
    return idle_plans(exports.plans(), exports.transactions(), reporting_date)

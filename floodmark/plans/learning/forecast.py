"""Forecast daily deposits per currency using a level, a damped trend and weekly seasonality.

Uses the full history, with weights that decay exponentially by week. Every estimate is built from
sums, so days without deposits count as 0 without gap filling.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import EXPORT_DATE
from floodmark.functions.columns import coalesce_zero, present
from floodmark.functions.money import is_deposit
from floodmark.sources.exports import Exports

HORIZON_DAYS = 28
# Fraction of weight retained per week of age. The level must adapt quickly to step changes.
LEVEL_DECAY = 0.5
TREND_DECAY = 0.92
SEASONALITY_DECAY = 0.95
# Fraction of the trend carried into each subsequent week.
DAMPING = 0.9
# Clip week-over-week changes to this fraction of the two-week mean; larger ones are launches or level shifts.
MAX_TREND_CHANGE = 0.2
# Pseudocount added to each weekday, which keeps seasonality flat for low-volume currencies.
WEEKDAY_PRIOR = 2.0


def daily_deposits(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(is_deposit() & present("currency"))
        .groupBy("currency", F.to_date("txn_timestamp").alias("day"))
        .agg(F.count("*").alias("deposits"))
    )


def fit(history: DataFrame, forecast_start: date) -> DataFrame:
    """Estimate each currency's daily ``level``, weekly ``slope`` and weekday factors (``shape``).

    Weeks and weekdays are relative to ``forecast_start``. Days before a currency's first deposit
    are excluded rather than treated as zero.
    """
    day_offset = F.datediff("day", F.lit(forecast_start))
    history = history.withColumn("age", -1 - F.floor(day_offset / 7))

    def apply_decay(decay: float) -> Column:
        return F.pow(decay, "age") * F.col("deposits")

    def sum_weights(decay: float, weekday: Column | int) -> Column:
        """Sum the weights of every occurrence of ``weekday`` since the currency's first deposit."""
        return (1 - F.pow(decay, F.floor((weekday - F.col("launch")) / 7))) / (
            1 - decay
        )

    weekday_sums = [
        coalesce_zero(
            F.sum(F.when(F.pmod(day_offset, 7) == day, apply_decay(SEASONALITY_DECAY)))
        )
        for day in range(7)
    ]
    weighted_sums = history.groupBy("currency").agg(
        F.min(day_offset).alias("launch"),
        F.sum(apply_decay(LEVEL_DECAY)).alias("recent"),
        F.sum(apply_decay(SEASONALITY_DECAY)).alias("overall"),
        F.array(*weekday_sums).alias("by_weekday"),
    )
    mean = F.col("overall") / sum(
        sum_weights(SEASONALITY_DECAY, day) for day in range(7)
    )
    seasonality = F.transform(
        "by_weekday",
        lambda observed, day: (observed + WEEKDAY_PRIOR)
        / (mean * sum_weights(SEASONALITY_DECAY, day) + WEEKDAY_PRIOR),
    )
    level = F.col("recent") / sum(
        sum_weights(LEVEL_DECAY, day) * F.col("shape")[day] for day in range(7)
    )
    levels = weighted_sums.withColumn("shape", seasonality).select(
        "currency", level.alias("level"), "shape"
    )
    return levels.join(_estimate_trend_slopes(history), "currency")


def _estimate_trend_slopes(history: DataFrame) -> DataFrame:
    """Estimate slopes from the exponentially weighted mean of clipped week-over-week changes."""
    later_week, earlier_week = (
        F.struct((F.col("age") - lag).alias("pair"), F.lit(1 - 2 * lag).alias("sign"))
        for lag in (0, 1)
    )
    weekly_changes = (
        history.select(
            "currency", "deposits", F.inline(F.array(later_week, earlier_week))
        )
        .where(F.col("pair") >= 0)
        .groupBy("currency", "pair")
        .agg(
            F.sum(F.col("sign") * F.col("deposits")).alias("change"),
            (F.sum("deposits") / 2).alias("mean"),
        )
    )
    clipped_change = F.signum("change") * F.least(
        F.abs("change"), MAX_TREND_CHANGE * F.col("mean")
    )
    weight = (1 - TREND_DECAY) * F.pow(TREND_DECAY, "pair")
    return weekly_changes.groupBy("currency").agg(
        F.sum(weight * clipped_change / 7).alias("slope")
    )


def forecast(
    transactions: DataFrame, forecast_start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast deposit counts per currency and day, using only data before ``forecast_start``."""
    history = daily_deposits(
        transactions.where(F.col("txn_timestamp") < F.lit(forecast_start))
    )
    days_ahead = F.col("ahead")
    weeks_after_level = LEVEL_DECAY / (1 - LEVEL_DECAY) + 1 + F.floor(days_ahead / 7)
    damped_trend = (
        F.col("slope")
        * DAMPING
        * (1 - F.pow(DAMPING, weeks_after_level))
        / (1 - DAMPING)
    )
    forecast_count = F.greatest(F.col("level") + damped_trend, F.lit(0.0)) * F.get(
        "shape", days_ahead % 7
    )
    return (
        fit(history, forecast_start)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .select(
            "currency",
            F.date_add(F.lit(forecast_start), days_ahead).alias("day"),
            F.round(forecast_count, 4).alias("forecast_count"),
        )
    )


def forecast_daily_deposits(
    spark: SparkSession,
    data_dir: str,
    forecast_start: date = EXPORT_DATE - timedelta(HORIZON_DAYS),
) -> DataFrame:
    """Backtest a four-week forecast of daily deposit counts per currency.

    The model is fitted only on deposits before ``forecast_start``. Each row includes both the
    forecast and the actual count.
    """
    transactions = Exports(spark, data_dir).transactions()
    actuals = daily_deposits(
        transactions.where(F.col("txn_timestamp") >= F.lit(forecast_start))
    )
    return (
        forecast(transactions, forecast_start)
        .join(actuals, ["currency", "day"], "left")
        .select(
            "currency",
            F.col("day").alias("forecast_day"),
            coalesce_zero("deposits").alias("actual_count"),
            "forecast_count",
        )
    )

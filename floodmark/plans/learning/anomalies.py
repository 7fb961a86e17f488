"""Score transactions for anomalies relative to each customer's baseline.

The score is the sum of three negative log-likelihoods: amount, time of day and currency. Customer
baselines are leave-one-out, so that a transaction cannot mask its own anomaly. They are smoothed
with a global prior from all customers, so that new customers are scored against typical behaviour.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.columns import coalesce_zero, present
from floodmark.functions.money import is_live
from floodmark.operators.keyed import join_dimension
from floodmark.plans.reports.customers import with_customer
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize

HOURS_PER_DAY_PART = 3
# Weight of the global prior, as an equivalent number of the customer's own transactions.
PRIOR_WEIGHT = 3.0
# Log-scaled amounts are modelled with Student's t, whose heavy tails keep one component from dominating.
DEGREES_OF_FREEDOM = 8
# Variance floor, so that a 10% deviation is not anomalous even for a customer with constant amounts.
MIN_VARIANCE = 0.01

_GROUP_COLUMNS = ("customer_uid", "currency", "day_part")
_SUM_COLUMNS = ("n", "sized", "size", "square")


def compute_anomaly_scores(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return component scores, total score and main reason per non-deleted transaction with a customer."""
    features = with_customer(transactions.where(is_live()), plans).withColumns(
        {
            "day_part": F.floor(F.hour("txn_timestamp") / HOURS_PER_DAY_PART),
            "size": F.asinh("amount"),
        }
    )
    component_scores = {
        "amount": F.when(present("size"), _amount_anomaly_score()),
        "time": F.when(present("day_part"), -F.log("part_chance")),
        "currency": -F.log("currency_chance"),
    }
    score_cols = {
        f"{reason}_surprise": coalesce_zero(value)
        for reason, value in component_scores.items()
    }
    scored_reasons = [
        F.struct(
            F.col(f"{reason}_surprise").alias("surprise"), F.lit(reason).alias("reason")
        )
        for reason in component_scores
    ]
    return (
        join_dimension(
            features,
            _compute_customer_baselines(features),
            *_GROUP_COLUMNS,
            match_nulls=True,
        )
        .withColumns(score_cols)
        .select(
            "txn_id",
            "customer_uid",
            "currency",
            "amount",
            "txn_timestamp",
            *score_cols,
            sum(map(F.col, score_cols)).alias("score"),
            F.greatest(*scored_reasons)["reason"].alias("main_reason"),
        )
    )


def _compute_customer_baselines(features: DataFrame) -> DataFrame:
    """Compute the baseline statistics for scoring, per customer, currency and time-of-day bucket."""
    scaled_amount = F.col("size")
    group_stats = features.groupBy(*_GROUP_COLUMNS).agg(
        F.count("*").alias("n"),
        F.count(scaled_amount).alias("sized"),
        F.sum(scaled_amount).alias("size"),
        F.sum(scaled_amount * scaled_amount).alias("square"),
    )
    group_stats = materialize(group_stats, "habits", transactions=F.sum("n"))
    groupings = {
        "all_in_currency": ["currency"],
        "all_in_part": ["day_part"],
        "own": ["customer_uid"],
        "own_in_currency": ["customer_uid", "currency"],
        "own_in_part": ["customer_uid", "day_part"],
    }
    sums = F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    baselines = group_stats.rows.select(*_GROUP_COLUMNS)
    for name, group_cols in groupings.items():
        totals = group_stats.rows.groupBy(*group_cols).agg(sums.alias(name))
        baselines = join_dimension(baselines, totals, *group_cols, match_nulls=True)

    def estimate_probability(customer_col: str, global_col: str) -> Column:
        global_share = F.col(f"{global_col}.n") / F.lit(
            group_stats.measures["transactions"]
        )
        matching_count = F.col(f"{customer_col}.n") - 1
        other_txn_count = F.col("own.n") - 1
        return (matching_count + PRIOR_WEIGHT * global_share) / (
            other_txn_count + PRIOR_WEIGHT
        )

    return baselines.select(
        *_GROUP_COLUMNS,
        "all_in_currency",
        "own_in_currency",
        estimate_probability("own_in_currency", "all_in_currency").alias(
            "currency_chance"
        ),
        estimate_probability("own_in_part", "all_in_part").alias("part_chance"),
    )


def _amount_anomaly_score() -> Column:
    customer_stats = F.col("own_in_currency")
    global_stats = F.col("all_in_currency")
    scaled_amount = F.col("size")

    def compute_smoothed_mean(stat_name: str, current_value: Column) -> Column:
        prior = PRIOR_WEIGHT * global_stats[stat_name] / global_stats["sized"]
        return (customer_stats[stat_name] - current_value + prior) / (
            customer_stats["sized"] - 1 + PRIOR_WEIGHT
        )

    mean = compute_smoothed_mean("size", scaled_amount)
    variance = F.greatest(
        compute_smoothed_mean("square", scaled_amount * scaled_amount) - mean * mean,
        F.lit(MIN_VARIANCE),
    )
    squared_z_score = (scaled_amount - mean) ** 2 / variance
    return (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(squared_z_score / DEGREES_OF_FREEDOM)


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score transactions by how far they deviate from their customer's baseline.

    A higher ``score`` is more anomalous, and ``main_reason`` indicates whether amount, time of day
    or currency contributed most.
    """
    exports = Exports(spark, data_dir)
    return compute_anomaly_scores(exports.transactions(), exports.plans())

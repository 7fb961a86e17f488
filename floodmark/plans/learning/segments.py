"""Segment customers by savings behaviour using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.columns import coalesce_zero, present
from floodmark.functions.money import is_buy, is_live, is_sell
from floodmark.functions.times import truncate_to_month
from floodmark.plans.reports.customers import with_customer
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize

FEATURE_COLUMNS = ("plan_count", "buy_count", "sell_count", "active_months")


def build_customer_features(plans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count plans, buys, sells and months with a transaction for each customer with a live plan."""
    plans = plans.where(is_live() & present("customer_uid"))
    plan_months = (
        transactions.where(is_live())
        .groupBy("plan_id", truncate_to_month("txn_timestamp").alias("month"))
        .agg(F.count_if(is_buy()).alias("buys"), F.count_if(is_sell()).alias("sells"))
    )
    activity = (
        with_customer(plan_months, plans)
        .groupBy("customer_uid")
        .agg(
            F.sum("buys").alias("buy_count"),
            F.sum("sells").alias("sell_count"),
            F.count_distinct("month").alias("active_months"),
        )
    )
    return (
        plans.groupBy("customer_uid")
        .agg(F.count("*").alias("plan_count"))
        .join(activity, "customer_uid", "left")
        .select(
            "customer_uid",
            *(coalesce_zero(name).alias(name) for name in FEATURE_COLUMNS),
        )
    )


def assign_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 7, most_passes: int = 1000
) -> DataFrame:
    """Add a ``segment`` column by clustering the log-transformed counts, scaled to unit variance.

    Raises ``RuntimeError`` if k-means does not converge in fewer than ``most_passes`` iterations.
    """
    materialized = materialize(
        features,
        "habits",
        **{name: F.stddev_pop(F.log1p(name)) for name in FEATURE_COLUMNS},
    )
    if not materialized.count:
        return materialized.rows.withColumn("segment", F.lit(0))
    # Rounding error can give a constant feature a tiny standard deviation; avoid amplifying it.
    weights = {
        name: 1 / stddev if stddev > 1e-9 else 0.0
        for name, stddev in materialized.measures.items()
    }
    feature_vector = array_to_vector(
        F.array(*(F.log1p(name) * weights[name] for name in FEATURE_COLUMNS))
    )
    training_df = materialized.rows.withColumn("features", feature_vector)
    model = KMeans(
        k=num_segments,
        predictionCol="segment",
        maxIter=most_passes,
        tol=0.01,
        seed=seed,
    ).fit(training_df)
    if model.summary.numIter >= most_passes:
        raise RuntimeError(f"The segments did not settle in {most_passes} passes")
    return model.transform(training_df).drop("features")


def segment_savers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments for targeting and planning.

    The features are the counts of live plans, buys, sells and active months. Segment numbers are
    arbitrary labels.
    """
    exports = Exports(spark, data_dir)
    return assign_segments(
        build_customer_features(exports.plans(), exports.transactions())
    )

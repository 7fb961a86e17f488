"""Predict plan cancellation from early activity."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.columns import code, coalesce_zero, present
from floodmark.functions.money import is_buy, is_live, is_sell
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize, scratch_path

EARLY_DAYS = 30
# Plan IDs end in a random hexadecimal digit, so these suffixes select a 25% holdout set.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2", "3")
# Product types are free text. Feature hashing bounds the model size regardless of their cardinality.
HASHED_FEATURES = 1024


def build_plan_features(plans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build each started plan's ``label`` and the ``features`` known after ``EARLY_DAYS`` days.

    The label is 1 for cancelled plans, 0 for completed plans and null otherwise.
    """
    daily_activity = (
        transactions.where(is_live())
        .groupBy("plan_id", F.to_date("txn_timestamp").alias("day"))
        .agg(F.count_if(is_buy()).alias("buys"), F.count_if(is_sell()).alias("sells"))
    )
    plan_age_days = F.datediff("day", "start_date")
    is_early = plan_age_days < EARLY_DAYS
    has_buys = F.col("buys") > 0
    early_activity = (
        plans.where(is_live() & present("start_date"))
        .join(daily_activity, "plan_id", "left")
        .groupBy("plan_id", "status", "product_type", "frequency", "amount")
        .agg(
            F.count_if(is_early & has_buys).alias("buy_days"),
            coalesce_zero(F.max(F.when(is_early & has_buys, plan_age_days + 1))).alias(
                "last_buy_day"
            ),
            coalesce_zero(F.sum(F.when(is_early, F.col("sells")))).alias("sells"),
        )
    )
    feature_cols = _feature_columns()
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=[*feature_cols], outputCol="features"
    )
    label = F.when(F.col("status") == "cancelled", 1).when(
        F.col("status") == "completed", 0
    )
    hashed = hasher.transform(early_activity.withColumns(feature_cols))
    return hashed.select("plan_id", "status", label.alias("label"), "features")


def _feature_columns() -> dict[str, Column]:
    frequency = code("frequency")
    buy_days = F.col("buy_days")
    interval_days = (
        F.when(frequency == "daily", 1).when(frequency == "weekly", 7).otherwise(30)
    )
    return {
        "product": code("product_type"),
        "schedule": frequency,
        "log_amount": F.log1p(F.greatest("amount", F.lit(0.0))),
        "log_buy_days": F.log1p(buy_days),
        "never_paid": (buy_days == 0).cast("double"),
        "share_paid": F.least(buy_days * interval_days / EARLY_DAYS, F.lit(1.0)),
        "kept_paying": F.greatest("last_buy_day", F.lit(0)) / EARLY_DAYS,
        "log_sells": F.log1p("sells"),
    }


def is_holdout() -> Column:
    return present("label") & F.right("plan_id", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES)


def train_model(features: DataFrame, model_dir: str) -> LogisticRegressionModel | None:
    """Train and save a model on labelled plans outside the holdout set; return None if there are none.

    Returns the reloaded model, because the fitted model's training summary references the
    SparkSession and cannot be serialized to executors.
    """
    training_data = features.where(present("label") & ~is_holdout())
    if training_data.isEmpty():
        return None
    LogisticRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
        training_data
    ).save(model_dir)
    return LogisticRegressionModel.load(model_dir)


def score(model: LogisticRegressionModel | None, features: DataFrame) -> DataFrame:
    """Predict each plan's cancellation probability, defaulting to 0.5 if there is no model."""
    if model is None:
        return features.select(
            "plan_id", "label", F.lit(0.5).alias("cancel_probability")
        )
    probability = vector_to_array(F.col("probability"))[1].alias("cancel_probability")
    return model.transform(features).select("plan_id", "label", probability)


def predict_plan_cancellation(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each active plan's cancellation probability from its first 30 days.

    Trains a logistic regression on cancelled and completed plans and saves it to ``model_dir``.
    The 25% holdout set is also scored and returned with its true labels for model evaluation.
    """
    exports = Exports(spark, data_dir)
    features = materialize(
        build_plan_features(exports.plans(), exports.transactions()), "signals"
    ).rows
    model = train_model(
        features, model_dir or scratch_path(spark, "cancellation-model")
    )
    return score(model, features.where(is_holdout() | (F.col("status") == "active")))

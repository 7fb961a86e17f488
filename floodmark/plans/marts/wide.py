"""A denormalized table for analysts: the fact table joined to both dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.money import is_live
from floodmark.operators.keyed import join_dimension
from floodmark.plans.marts.models import Models
from floodmark.sources.exports import Exports


def denormalize_transactions(models: Models) -> DataFrame:
    """Join transactions to plans and users, with users deduplicated by business key to avoid fan-out."""
    plans = models.plans.select(
        "plan_id",
        "product_type",
        F.col("customer_uid").alias("uid"),
        F.col("status").alias("plan_status"),
        F.col("deleted_at").alias("plan_deleted_at"),
    )
    users = models.customers.select("uid", "user_id", "occupation", "state")
    return join_dimension(
        join_dimension(models.transactions, plans, "plan_id"), users, "uid"
    ).select(
        "txn_id",
        "plan_id",
        *users.columns,
        "product_type",
        "plan_status",
        "amount",
        "currency",
        "side",
        "txn_timestamp",
        (is_live() & F.col("plan_deleted_at").isNull()).alias("is_live"),
    )


def transactions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per transaction, so analysts do not need to know the join keys.

    Adds the plan's product and status and the owner's ID, occupation and state. ``is_live`` is
    false if the transaction or its plan is soft-deleted.
    """
    return denormalize_transactions(Models(Exports(spark, data_dir)))

"""SCD Type 2 history of plans and users, preserving versions the current-state dimensions overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import COMMIT_ORDER, PLAN_COLUMNS, USER_FIELDS, USERS
from floodmark.functions.columns import present
from floodmark.functions.payloads import read_fields
from floodmark.operators.documents import identify_documents
from floodmark.operators.history import (
    detect_changes,
    build_state_log,
    build_scd2_history,
)
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize
from floodmark.storage.warehouse import Warehouse


def plan_versions(plans: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD2 history of each plan. A change to ``updated_at`` alone creates no new version."""
    tracked_cols = [
        name for name in PLAN_COLUMNS if name not in ("plan_id", "updated_at")
    ]
    return build_scd2_history(
        build_state_log(plans, changes, "plan_id"), "plan_id", tracked_cols
    )


def user_versions(payloads: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD2 history of each user, ignoring update timestamps and unmodelled fields."""
    key_field, *attributes = (
        field for field in USER_FIELDS if field.source != USERS.stamp
    )
    documents = identify_documents(changes, USERS).where(present("record_key"))
    user_id = F.col("record_key").alias(key_field.name)
    parsed_changes = read_fields(
        documents.withColumn("data", F.col("doc")), attributes, user_id, *COMMIT_ORDER
    )
    states = build_state_log(
        read_fields(payloads, [key_field, *attributes]), parsed_changes, key_field.name
    )
    # Materialize to avoid repeating the expensive parsing, since ordering reads its input more than once.
    materialized_states = materialize(states, "user-states").rows
    return build_scd2_history(
        materialized_states, key_field.name, [field.name for field in attributes]
    )


def status_transitions(plans: DataFrame, changes: DataFrame) -> DataFrame:
    """Count status transitions by commit date, previous status and new status."""
    states = build_state_log(plans.select("plan_id", "status"), changes, "plan_id")
    return (
        detect_changes(states, "plan_id", ["status"])
        .frame()
        .where(present("before"))
        .groupBy(
            F.to_date("committed_at").alias("change_day"),
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("plan_id").alias("plan_count"),
        )
    )


def plan_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD2 plan dimension, with one row per plan and version.

    A change to any column other than ``updated_at`` creates a version, valid from its commit until
    the next version. The exported row has a null start time and the current version a null end time.
    """
    exports = Exports(spark, data_dir)
    history = plan_versions(exports.plans(), exports.table("plan_changes"))
    return Warehouse(spark, warehouse_dir).table("plan_history").replace(history)


def user_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD2 user dimension, with one row per user and version.

    A document that changes the business ID, a name, the occupation or the state creates a version.
    The version from the raw payload has a null start time and the current version a null end time.
    """
    exports = Exports(spark, data_dir)
    history = user_versions(exports.payloads(USERS), exports.table("user_changes"))
    return Warehouse(spark, warehouse_dir).table("user_history").replace(history)


def plan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily status transitions to track plan pauses, cancellations and completions.

    Returns one row per commit date, previous status and new status. Null is treated as a status,
    and a plan's initial state does not count as a transition.
    """
    exports = Exports(spark, data_dir)
    return status_transitions(exports.plans(), exports.table("plan_changes"))

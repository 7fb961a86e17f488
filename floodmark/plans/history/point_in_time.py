"""Point-in-time reconstruction of tables and plan ownership."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import EXPORT_TIME
from floodmark.functions.columns import present
from floodmark.operators.history import get_latest_states, build_state_log
from floodmark.operators.keyed import join_dimension
from floodmark.operators.ordered import as_of_join
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import Warehouse


def table_as_of(
    snapshot: DataFrame, changes: DataFrame, key: str, as_of: datetime
) -> DataFrame:
    """Apply changes committed up to ``as_of`` to the snapshot, adding each row's ``last_change_id``."""
    states = get_latest_states(
        snapshot, changes.where(F.col("committed_at") <= F.lit(as_of)), key
    )
    return states.select(*snapshot.columns, F.col("change_id").alias("last_change_id"))


def join_owners_at_commit(
    txn_changes: DataFrame, plans: DataFrame, plan_changes: DataFrame
) -> DataFrame:
    """Join each transaction change to its plan's owner and status at commit time, and current owner."""
    keyed_changes = txn_changes.where(present("txn_id")).select(
        "change_id", "txn_id", "plan_id", "committed_at"
    )
    plans = plans.select("plan_id", "customer_uid", "status")
    states = build_state_log(plans, plan_changes, "plan_id")
    enriched_changes = as_of_join(
        keyed_changes.distinct(),
        states,
        on="plan_id",
        time="committed_at",
        tie_break="change_id",
        into="plan",
    )
    current_owners = get_latest_states(plans, plan_changes, "plan_id").select(
        "plan_id", "customer_uid"
    )
    return join_dimension(enriched_changes, current_owners, "plan_id").select(
        *keyed_changes.columns,
        present("plan").alias("plan_known"),
        F.col("plan.customer_uid").alias("owner_then"),
        F.col("plan.status").alias("status_then"),
        F.col("customer_uid").alias("owner_now"),
    )


def restore_transactions_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = EXPORT_TIME + timedelta(weeks=2),
) -> DataFrame:
    """Write a point-in-time snapshot of the transaction table for audits and recovery.

    Each transaction uses its latest change committed at or before ``as_of``, recorded in
    ``last_change_id``, or falls back to its exported row. Update timestamps are ignored.
    """
    exports = Exports(spark, data_dir)
    changes = exports.table("transaction_changes")
    restored = table_as_of(exports.transactions(), changes, "txn_id", as_of)
    return (
        Warehouse(spark, warehouse_dir).table("restored_transactions").replace(restored)
    )


def transaction_owner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan's owner at commit time and its current owner for each transaction change.

    The fact table holds only the current owner, which misattributes history after an ownership
    transfer. Returns one row per distinct change with a non-null transaction ID.
    """
    exports = Exports(spark, data_dir)
    txn_changes = exports.table("transaction_changes")
    plan_changes = exports.table("plan_changes")
    return join_owners_at_commit(txn_changes, exports.plans(), plan_changes)

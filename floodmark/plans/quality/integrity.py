"""Primary key and referential integrity checks for incoming data and the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import PLANS, TRANSACTIONS, USERS, Dataset
from floodmark.functions.columns import union_with_label, present
from floodmark.functions.json_values import parse_json_objects
from floodmark.functions.money import is_live
from floodmark.functions.payloads import Field, read_fields
from floodmark.operators.checks import (
    ColumnCheck,
    find_orphan_rows,
    find_key_violations,
    run_checks,
)
from floodmark.operators.documents import identify_documents
from floodmark.operators.profile import profile_columns
from floodmark.plans.marts.models import Models
from floodmark.session import run_in_parallel
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that would make a merge ambiguous, before it runs.

    Checks the user export and the plan and transaction change feeds. Returns one row per input
    and null or duplicate key; lines without a parseable ID count as null keys.
    """
    exports = Exports(spark, data_dir)
    documents = identify_documents(exports.user_documents(), USERS)
    violations = {
        "user_documents": find_key_violations(documents, "record_key"),
        "plan_changes": find_key_violations(exports.table("plan_changes"), "plan_id"),
        "transaction_changes": find_key_violations(
            exports.table("transaction_changes"), "txn_id"
        ),
    }
    return union_with_label("table_name", violations)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source rows that reference a missing plan or owner.

    The sources are exported independently, so referential integrity is not guaranteed. Null
    foreign keys are allowed, and IDs must match exactly.
    """

    def report_orphans(
        dataset: Dataset, child_df: DataFrame, foreign_key: str, parent_keys: DataFrame
    ) -> DataFrame:
        return find_orphan_rows(child_df, foreign_key, parent_keys).select(
            F.lit(dataset.name).alias("table_name"),
            F.col(dataset.key).alias("record_id"),
            F.col(foreign_key).alias("missing_value"),
            is_live().alias("is_live"),
        )

    exports = Exports(spark, data_dir)
    plans = exports.plans()
    documents = parse_json_objects(exports.user_documents(), "doc").where(
        present("document")
    )
    uids = read_fields(documents, [Field("uid", "string", "Uid")], column="doc")
    return report_orphans(
        TRANSACTIONS, exports.transactions(), "plan_id", plans.select("plan_id")
    ).union(report_orphans(PLANS, plans, "customer_uid", uids))


def run_mart_checks(models: Models) -> DataFrame:
    """Run the ten data quality checks on the three marts. A failing check does not stop the others."""
    uids = models.users.select("uid")
    user_checks = [
        ColumnCheck("key_invalid", "user_id", not_null=True, unique=True),
        ColumnCheck("uid_null", "uid", not_null=True),
        ColumnCheck("uid_repeated", "uid", unique=True),
    ]
    plan_checks = [
        ColumnCheck("key_invalid", "plan_id", not_null=True, unique=True),
        ColumnCheck("owner_null", "customer_uid", not_null=True),
        ColumnCheck("owner_unknown", "customer_uid", among=uids),
    ]
    fact_checks = [
        ColumnCheck("key_invalid", "txn_id", not_null=True, unique=True),
        ColumnCheck("plan_null", "plan_id", not_null=True),
        ColumnCheck("plan_unknown", "plan_id", among=models.plans.select("plan_id")),
        ColumnCheck("user_unknown", "user_id", among=uids),
    ]
    results = {
        "dim_users": run_checks(models.users, user_checks),
        "dim_savings_plans": run_checks(models.plans, plan_checks),
        "fct_transactions": run_checks(models.fact, fact_checks),
    }
    return union_with_label("model", results)


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marts' data quality checks and return the checked and failed row counts for each.

    The checks cover each mart's primary key, null and duplicate business keys, and the foreign
    keys from fact to plan to user.
    """
    models = Models(Exports(spark, data_dir))
    # Several checks reuse each dimension's keys, so materialize them to avoid repeated parsing.
    models.users, models.plans = run_in_parallel(
        spark,
        lambda: materialize(models.users.select("user_id", "uid"), "user-ids").rows,
        lambda: materialize(
            models.plans.select("plan_id", "customer_uid"), "plan-ids"
        ).rows,
    )
    return run_mart_checks(models)


def profile_mart_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every mart column to help detect empty, skewed or oversized values.

    All statistics are exact. Blank counts and lengths are reported for string columns only.
    """
    models = Models(Exports(spark, data_dir))
    profiles = {
        "dim_users": profile_columns(models.users),
        "dim_savings_plans": profile_columns(models.plans),
        "fct_transactions": profile_columns(models.fact),
    }
    return union_with_label("model", profiles)

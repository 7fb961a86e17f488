"""The dimensional model, defined as lazy DataFrames over raw payloads.

Soft-deleted rows are not filtered out: they are retained with their ``deleted_at``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.datasets import (
    PLAN_FIELDS,
    PLANS,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
    USER_FIELDS,
    USERS,
)
from floodmark.functions.payloads import Field, read_fields
from floodmark.operators.keyed import (
    latest_per_key,
    join_dimension,
    disable_broadcast_if_large,
    semi_join,
    anti_join,
)
from floodmark.storage.scratch import WriteResult, materialize
from floodmark.storage.warehouse import RawTables

# The marts round amounts to two decimals and rates to six, and keep timestamps in source local time.
MODEL_TYPES = {
    "decimal(18,4)": "decimal(18,2)",
    "decimal(18,8)": "decimal(18,6)",
    "timestamp": "timestamp_ntz",
}


def to_model_fields(fields: Sequence[Field]) -> list[Field]:
    return [
        replace(field, type=MODEL_TYPES.get(field.type, field.type)) for field in fields
    ]


def parse_users(payloads: DataFrame) -> DataFrame:
    return read_fields(payloads, to_model_fields(USER_FIELDS))


def parse_plans(payloads: DataFrame) -> DataFrame:
    return read_fields(payloads, to_model_fields(PLAN_FIELDS))


def parse_transactions(payloads: DataFrame) -> DataFrame:
    return read_fields(payloads, to_model_fields(TRANSACTION_FIELDS))


def cast_to_model_types(transactions: DataFrame) -> DataFrame:
    """Cast source transaction fields to the fact table's types, leaving other columns unchanged."""
    fields = to_model_fields(TRANSACTION_FIELDS)
    return transactions.withColumns(
        {field.name: F.col(field.name).cast(field.type) for field in fields}
    )


def with_owner(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan's owner as ``user_id`` after ``plan_id``; null for a null or unmatched plan.

    This ``user_id`` is a business key: it joins to ``dim_users.uid``, not ``dim_users.user_id``.
    """
    owners = plans.select("plan_id", F.col("customer_uid").alias("user_id"))
    columns = list(transactions.columns)
    columns.insert(columns.index("plan_id") + 1, "user_id")
    return join_dimension(transactions, owners, "plan_id").select(*columns)


def new_owners(previous_plans: DataFrame, changed_plans: DataFrame) -> WriteResult:
    """Return the plan and owner pairs in ``changed_plans`` that are not in ``previous_plans``.

    Few plan updates change the owner. The result is materialized so that Spark knows its size
    and, if it is small, can broadcast it to avoid shuffling the fact table.
    """
    ownership_columns = ["plan_id", "customer_uid"]
    previous_owners = semi_join(previous_plans, changed_plans, ["plan_id"])
    return materialize(
        anti_join(
            changed_plans.select(*ownership_columns), previous_owners, ownership_columns
        ),
        "new-owners",
    )


def find_owner_changes(fact: DataFrame, owners: WriteResult) -> DataFrame:
    """Return the fact rows whose plan has a different owner in ``owners``, with ``user_id`` updated."""
    if not owners.count:
        return fact.where(F.lit(False))
    return (
        join_dimension(
            fact,
            disable_broadcast_if_large(owners.rows, owners.count),
            "plan_id",
            how="inner",
        )
        .where(~F.col("user_id").eqNullSafe(F.col("customer_uid")))
        .withColumn("user_id", F.col("customer_uid"))
        .drop("customer_uid")
    )


@dataclass
class Models:
    """Typed models over a set of raw tables. Each uses the snapshot current at first access."""

    raw: RawTables

    @cached_property
    def users(self) -> DataFrame:
        return parse_users(self.raw.payloads(USERS))

    @cached_property
    def plans(self) -> DataFrame:
        return parse_plans(self.raw.payloads(PLANS))

    @cached_property
    def transactions(self) -> DataFrame:
        return parse_transactions(self.raw.payloads(TRANSACTIONS))

    @cached_property
    def fact(self) -> DataFrame:
        return with_owner(self.transactions, self.plans)

    @cached_property
    def customers(self) -> DataFrame:
        """The latest user record per business key, with ties broken by the highest ``user_id``."""
        users_with_uid = self.users.where(F.col("uid").isNotNull())
        return latest_per_key(users_with_uid, ["uid"], ["last_updated_at", "user_id"])

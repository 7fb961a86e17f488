"""Publish the staging views and run a full rebuild of the marts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import PLANS, TRANSACTIONS
from floodmark.plans.marts.models import Models, with_owner
from floodmark.session import run_in_parallel
from floodmark.sources.exports import Exports
from floodmark.storage.table import Table
from floodmark.storage.warehouse import RawTables, Warehouse

VIEWS = ("stg_users", "stg_savings_plans", "stg_savings_transactions")
MART_KEYS = {
    "dim_users": "user_id",
    "dim_savings_plans": "plan_id",
    "fct_transactions": "txn_id",
}


def mart_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(name, MART_KEYS[name])


def raw_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current versions of the raw tables that the fact table is built from."""
    return {
        dataset.name: warehouse.raw(dataset).table.version()
        for dataset in (TRANSACTIONS, PLANS)
    }


class StoredModels(Models):
    """Models backed by the most recently built marts, so reports avoid parsing raw payloads."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.users, self.plans, self.fact = (
            mart_table(warehouse, name).read() for name in MART_KEYS
        )
        self.transactions = self.fact.drop("user_id")


def publish_view(name: str, rows: DataFrame) -> DataFrame:
    """Register ``rows`` as a session-scoped temporary view called ``name``."""
    rows.createOrReplaceTempView(name)
    return rows


class MartBuilder:
    """Builds the marts of ``warehouse`` from ``raw``, which defaults to the warehouse's raw tables.

    Each mart is replaced atomically, so a failed build leaves the previous table in place.
    """

    def __init__(self, warehouse: Warehouse, raw: RawTables | None = None):
        self.warehouse = warehouse
        self.raw = raw or warehouse

    def build_users(self) -> DataFrame:
        return self._store(
            "dim_users", publish_view("stg_users", Models(self.raw).users)
        )

    def build_plans(self) -> DataFrame:
        plans = publish_view("stg_savings_plans", Models(self.raw).plans)
        return self._store("dim_savings_plans", plans)

    def build_fact(self) -> DataFrame:
        """Build the plan dimension, then the fact table, recording input versions for later refreshes."""
        input_versions = (
            raw_versions(self.warehouse) if self.raw is self.warehouse else {}
        )
        plans = self.build_plans()
        if input_versions:
            input_versions["dimension"] = mart_table(
                self.warehouse, "dim_savings_plans"
            ).version()
        transactions = publish_view(
            "stg_savings_transactions", Models(self.raw).transactions
        )
        return self._store(
            "fct_transactions", with_owner(transactions, plans), **input_versions
        )

    def build_all(self) -> DataFrame:
        """Build all three marts and return the fact table."""
        return run_in_parallel(self.warehouse.spark, self.build_users, self.build_fact)[
            -1
        ]

    def describe(self) -> DataFrame:
        """Query each published model and return one row with its columns and freshness metrics."""
        read_table = self.warehouse.spark.table
        views = [_describe(name, "view", read_table(name)) for name in VIEWS]
        marts = [_describe(name, "table", read_table(name)) for name in MART_KEYS]
        return reduce(DataFrame.union, views + marts)

    def _store(self, name: str, rows: DataFrame, **notes: int) -> DataFrame:
        return publish_view(
            name, mart_table(self.warehouse, name).replace(rows, **notes)
        )


def freshness_metrics(model: DataFrame) -> list[Column]:
    """Return aggregate expressions for a model's row count, soft-deleted count and latest update time."""
    is_users = "last_updated_at" in model.columns
    return [
        F.count("*").alias("row_count"),
        F.count(F.lit(None) if is_users else "deleted_at").alias("deleted_count"),
        F.max("last_updated_at" if is_users else "updated_at").alias("newest_update"),
    ]


def _describe(name: str, materialization: str, model: DataFrame) -> DataFrame:
    return model.agg(
        F.lit(name).alias("model"),
        F.lit(materialization).alias("materialized"),
        F.lit(",".join(model.columns)).alias("column_names"),
        *freshness_metrics(model),
    )


def _builder(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> MartBuilder:
    return MartBuilder(Warehouse(spark, warehouse_dir), Exports(spark, data_dir))


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed view over the raw user documents."""
    return publish_view("stg_users", Models(Exports(spark, data_dir)).users)


def stg_savings_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed view over the raw plans."""
    return publish_view("stg_savings_plans", Models(Exports(spark, data_dir)).plans)


def stg_savings_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed view over the raw transactions."""
    return publish_view(
        "stg_savings_transactions", Models(Exports(spark, data_dir)).transactions
    )


def dim_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the user dimension, with one row per raw document.

    ``user_id`` is the document id. ``uid`` is the business key that plans reference, and may be
    null or non-unique. Also publishes the ``stg_users`` view.
    """
    return _builder(spark, data_dir, warehouse_dir).build_users()


def dim_savings_plans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the plan dimension, with one row per raw plan, including soft-deleted plans.

    Amounts have two decimal places and timestamps are kept as written. Also publishes the
    ``stg_savings_plans`` view.
    """
    return _builder(spark, data_dir, warehouse_dir).build_plans()


def fct_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the plan dimension and then the fact table, with one row per raw transaction.

    ``user_id`` is the owner of the transaction's plan, or null if there is no matching plan.
    """
    return _builder(spark, data_dir, warehouse_dir).build_fact()


def build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the three views and rebuild the three marts.

    Returns a summary of all six published models: columns, row count, soft-deleted count and
    latest update time.
    """
    builder = _builder(spark, data_dir, warehouse_dir)
    builder.build_all()
    return builder.describe()

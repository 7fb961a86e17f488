"""Register the three typed views and three marts in the catalog so any session can query them."""

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import (
    EXPORT_TIME,
    LOAD_ORDER,
    PLAN_FIELDS,
    PLANS,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
    USER_FIELDS,
    USERS,
    Dataset,
)
from floodmark.functions.columns import union_with_label, quoted
from floodmark.functions.money import total
from floodmark.functions.payloads import read_fields_sql
from floodmark.plans.loading.loads import (
    exported_sources,
    load_all,
    init_warehouse_from_exports,
)
from floodmark.plans.marts.build import MART_KEYS, VIEWS, MartBuilder, freshness_metrics
from floodmark.plans.marts.models import to_model_fields
from floodmark.plans.marts.refresh import refresh_fact
from floodmark.publishing import (
    create_view,
    set_publish_database,
    get_publish_database,
    refresh_view,
)
from floodmark.session import run_in_parallel, create_local_dataframe
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import Warehouse

_VIEW_SOURCES = (
    (USERS, USER_FIELDS),
    (PLANS, PLAN_FIELDS),
    (TRANSACTIONS, TRANSACTION_FIELDS),
)
_INJECTED_FAILURE_MESSAGE = "The drill stops this build on purpose"
_MODEL_STATS_SCHEMA = """
    phase string, model string, row_count bigint, deleted_count bigint, newest_update timestamp_ntz,
    amount_total decimal(38,2), owner_count bigint
"""


def publish_models(warehouse: Warehouse, database: str) -> None:
    """Set ``database`` as the publish target and register the warehouse's tables and typed views."""
    set_publish_database(warehouse.spark, warehouse.path, database)
    for table in warehouse.tables():
        refresh_view(warehouse.path, table)
    for name, (dataset, fields) in zip(VIEWS, _VIEW_SOURCES, strict=True):
        warehouse.raw(dataset).create_if_missing()
        view_sql = read_fields_sql(
            f"{quoted(database)}.{dataset.raw_table}", to_model_fields(fields)
        )
        create_view(warehouse.spark, database, name, view_sql)


def publish_marts_in_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Publish the six models and report their statistics as seen from other sessions.

    A new session queries them by name after a build, a load, a simulated rebuild failure and a
    refresh. The views reflect the load immediately, while the marts only change on refresh.
    ``database`` defaults to the warehouse's current publish database, or else a generated name.
    """
    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(exports, LOAD_ORDER, warehouse_dir)
    database = (
        database
        or get_publish_database(spark, warehouse.path)
        or f"floodmark_{uuid4().hex}"
    )
    publish_models(warehouse, database)
    builder = MartBuilder(warehouse)
    phases = {
        "built": builder.build_all,
        "loaded": lambda: load_all(warehouse, exported_sources(exports), run_time),
        "failed": lambda: _simulate_failed_rebuild(warehouse),
        "refreshed": lambda: run_in_parallel(
            spark, builder.build_users, lambda: refresh_fact(warehouse)
        ),
    }
    stats_rows = []
    for phase, run_phase in phases.items():
        run_phase()
        stats_rows += [
            (phase, *row)
            for row in _collect_published_stats(spark.newSession(), database)
        ]
    return create_local_dataframe(spark, stats_rows, _MODEL_STATS_SCHEMA)


@dataclass(frozen=True)
class _FailingRawTables:
    """Raw tables that inject a failure into the last task, once other tasks are already writing."""

    warehouse: Warehouse

    def payloads(self, dataset: Dataset) -> DataFrame:
        failing_df = self.warehouse.spark.range(1, numPartitions=1).select(
            F.raise_error(_INJECTED_FAILURE_MESSAGE).cast("string")
        )
        return self.warehouse.payloads(dataset).union(failing_df)

    def watermark(self, dataset: Dataset) -> datetime:
        return self.warehouse.watermark(dataset)


def _simulate_failed_rebuild(warehouse: Warehouse) -> None:
    try:
        MartBuilder(warehouse, _FailingRawTables(warehouse)).build_all()
    except (PySparkException, Py4JJavaError) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise
    else:
        raise RuntimeError("The rebuild went through although it was made to fail")


def _collect_published_stats(session: SparkSession, database: str) -> list[Row]:
    def compute_stats(model: DataFrame) -> DataFrame:
        owner_column = next(
            (
                name
                for name in ("uid", "customer_uid", "user_id")
                if name in model.columns
            ),
            None,
        )
        return model.agg(
            *freshness_metrics(model),
            total("amount" if "amount" in model.columns else F.lit(0), scale=2).alias(
                "amount_total"
            ),
            (F.count_distinct(owner_column) if owner_column else F.lit(0)).alias(
                "owner_count"
            ),
        )

    models = {
        name: session.table(f"{quoted(database)}.{name}")
        for name in (*VIEWS, *MART_KEYS)
    }
    return union_with_label(
        "model", {name: compute_stats(model) for name, model in models.items()}
    ).collect()

"""Load the sources, then run a full or incremental refresh of the marts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import EXPORT_TIME, LOAD_ORDER, PLANS, TRANSACTIONS, Dataset
from floodmark.operators.incremental import load_table
from floodmark.operators.keyed import flag_existing_keys, prune_to_batch_keys, anti_join
from floodmark.plans.loading.loads import (
    exported_sources,
    load_all,
    init_warehouse_from_exports,
)
from floodmark.plans.marts.build import MartBuilder, mart_table, raw_versions
from floodmark.plans.marts.models import (
    find_owner_changes,
    new_owners,
    parse_plans,
    parse_transactions,
    with_owner,
)
from floodmark.session import run_in_parallel
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize
from floodmark.storage.table import Table
from floodmark.storage.warehouse import Warehouse


def fact_changes(
    fact: DataFrame, batch: DataFrame, plans: Table, since_version: int
) -> DataFrame:
    """Return the fact rows to upsert after a load, each with its ``change_kind``.

    These are the transactions in ``batch`` (inserted or updated), plus existing transactions of
    plans whose owner changed since the given version of the plan dimension (owner_changed).
    """
    flagged_batch = flag_existing_keys(batch, fact, "txn_id", into="_is_known")
    enriched_batch = with_owner(
        flagged_batch, prune_to_batch_keys(plans.read(), batch, "plan_id")
    )
    change_kind = F.when(F.col("_is_known"), "updated").otherwise("inserted")
    owner_changes = find_owner_changes(
        fact, new_owners(plans.read(since_version), plans.upserted_since(since_version))
    )
    owner_only_changes = anti_join(owner_changes, batch, ["txn_id"])
    return enriched_batch.select(*fact.columns, change_kind.alias("change_kind")).union(
        owner_only_changes.select(*fact.columns, F.lit("owner_changed"))
    )


def refresh_fact(warehouse: Warehouse) -> DataFrame:
    """Refresh the plan dimension and fact table from the raw tables and return the rows written.

    The fact table's commit metadata records its input versions, so a refresh covers every load
    since the previous refresh and is safe to retry after a failure. Falls back to a full rebuild
    if that metadata is missing or an input has since been overwritten.
    """
    fact = mart_table(warehouse, "fct_transactions")
    current_versions = raw_versions(warehouse)
    dimension = mart_table(warehouse, "dim_savings_plans")
    processed_versions = fact.commit().notes if fact.exists() else {}
    inputs = {
        "dimension": dimension,
        **{
            dataset.name: warehouse.raw(dataset).table
            for dataset in (TRANSACTIONS, PLANS)
        },
    }
    if not processed_versions or any(
        table.replaced_since(processed_versions[name]) for name, table in inputs.items()
    ):
        return (
            MartBuilder(warehouse)
            .build_fact()
            .withColumn("change_kind", F.lit("inserted"))
        )

    def read_upserts(dataset: Dataset) -> DataFrame:
        return warehouse.raw(dataset).table.upserted_since(
            processed_versions[dataset.name]
        )

    dimension.upsert(parse_plans(read_upserts(PLANS)))
    transactions = materialize(
        parse_transactions(read_upserts(TRANSACTIONS)), "loaded"
    ).rows
    changes = fact.stage(
        fact_changes(
            fact.read(), transactions, dimension, processed_versions["dimension"]
        )
    )
    fact.upsert(changes, **current_versions, dimension=dimension.version())
    return changes.rows


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the pipeline end to end and return the rebuilt fact table.

    All three sources are loaded incrementally, and the marts are rebuilt from the persisted raw
    tables.
    """
    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(exports, LOAD_ORDER, warehouse_dir)
    load_all(warehouse, exported_sources(exports), run_time)
    return MartBuilder(warehouse).build_all()


def refresh_fact_incrementally(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load transactions and plans, then upsert only the affected fact rows.

    The fact table is built first if it does not exist. Returns the rows written with their
    ``change_kind``; the resulting table is equivalent to a full rebuild.
    """
    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(
        exports, [TRANSACTIONS, PLANS], warehouse_dir
    )
    refresh_fact(warehouse)
    run_in_parallel(
        spark,
        lambda: load_table(warehouse.raw(TRANSACTIONS), exports.transactions()),
        lambda: load_table(warehouse.raw(PLANS), exports.plans()),
    )
    return refresh_fact(warehouse)

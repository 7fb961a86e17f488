"""Scheduled incremental load of users, transactions and plans."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import (
    EXPORT_TIME,
    LOAD_ORDER,
    PLAN_FIELDS,
    PLANS,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
    USER_FIELDS,
    USERS,
    Dataset,
)
from floodmark.functions.columns import quoted
from floodmark.functions.payloads import Field, field_count, read_fields
from floodmark.operators.incremental import (
    LoadOptions,
    LoadReport,
    load_documents,
    load_table,
)
from floodmark.operators.keyed import join_dimension, semi_join
from floodmark.session import run_in_parallel, create_local_dataframe
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import RawTable, Warehouse

REPORT_SCHEMA = """
    dataset string, load_order int, watermark_before timestamp, merged bigint, inserted bigint,
    updated bigint, rows_after bigint, watermark_after timestamp
"""

# Lazy source DataFrames in load order, holding either document lines or typed rows.
Sources = Mapping[Dataset, DataFrame]


def exported_sources(
    exports: Exports, datasets: Sequence[Dataset] = LOAD_ORDER
) -> Sources:
    return {
        dataset: (
            exports.user_documents()
            if dataset == USERS
            else exports.table(dataset.name)
        )
        for dataset in datasets
    }


def init_warehouse_from_exports(
    exports: Exports, datasets: Iterable[Dataset], warehouse_dir: str | None = None
) -> Warehouse:
    """Return a warehouse, seeding any missing raw tables with copies of the exported ones."""
    warehouse = Warehouse(exports.spark, warehouse_dir)

    def seed_raw_table(dataset: Dataset) -> None:
        warehouse.raw(dataset).import_if_missing(exports.payloads(dataset))

    run_in_parallel(
        exports.spark, *(partial(seed_raw_table, dataset) for dataset in datasets)
    )
    return warehouse


def load_sequentially(
    warehouse: Warehouse, sources: Sources, run_time: datetime, options: LoadOptions
) -> Iterator[LoadReport]:
    """Load each source from its own watermark, yielding its report once that load has committed."""
    for dataset, df in sources.items():
        raw = warehouse.raw(dataset)
        yield (
            load_documents(raw, df, run_time, options)
            if dataset.documents
            else load_table(raw, df, options)
        )


def load_all(
    warehouse: Warehouse,
    sources: Sources,
    run_time: datetime,
    options: LoadOptions = LoadOptions(),
) -> list[LoadReport]:
    """Load all sources. An error aborts the run and propagates; the next run catches up."""
    return list(load_sequentially(warehouse, sources, run_time, options))


def build_load_report(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    rows = [
        (
            report.dataset.name,
            load_order,
            report.before.watermark,
            report.merged,
            report.inserted,
            report.updated,
            report.after.row_count,
            report.after.watermark,
        )
        for load_order, report in enumerate(reports, start=1)
    ]
    return create_local_dataframe(spark, rows, REPORT_SCHEMA)


def read_with_source_schema(raw: RawTable, source: DataFrame) -> DataFrame:
    """Read a raw table using the schema of ``source``, with its key prepended as ``record_id``."""
    fields = [Field(name, dtype) for name, dtype in source.dtypes]
    typed_df = read_fields(
        raw.records(), fields, F.col("record_key").alias("record_id")
    )
    return typed_df.select("record_id", *map(quoted, source.columns))


def load_all_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the nightly incremental load of all three raw tables and return the load report.

    The report has one row per dataset, in load order, with the watermarks before and after the run
    and the number of distinct keys inserted or updated. Each table commits independently.
    """
    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(exports, LOAD_ORDER, warehouse_dir)
    return build_load_report(
        spark, load_all(warehouse, exported_sources(exports), run_time)
    )


def load_user_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXPORT_TIME,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Upsert changed user documents into their raw table and return its contents.

    Reads from ``lines`` if given, otherwise from the export. Documents are deduplicated by id, keeping
    the latest timestamp and, on a tie, the later line. The result has each stored user's modelled
    fields and the total number of fields in the payload.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [USERS], warehouse_dir).raw(USERS)
    load_documents(raw, exports.user_documents() if lines is None else lines, run_time)
    return read_fields(raw.payloads(), USER_FIELDS, field_count())


def load_savings_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert changed transactions into their raw table and return its contents.

    Stored payloads are parsed back into the source types, exposing any loss of decimal precision,
    microseconds or nulls during the load.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [TRANSACTIONS], warehouse_dir).raw(
        TRANSACTIONS
    )
    load_table(raw, exports.transactions())
    return read_fields(raw.payloads(), TRANSACTION_FIELDS, field_count())


def load_savings_plans(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert changed plans into their raw table and return its contents.

    Stored payloads are parsed back into the source types and returned with their field counts.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [PLANS], warehouse_dir).raw(PLANS)
    load_table(raw, exports.plans())
    return read_fields(raw.payloads(), PLAN_FIELDS, field_count())


def load_into_empty_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Run the initial load of a new warehouse and return every stored record's key and timestamp.

    Uses the regular incremental load: an empty raw table has the epoch as its watermark, so every
    record with a valid timestamp qualifies.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_all(warehouse, exported_sources(Exports(spark, data_dir)), run_time)

    def read_stored_records(dataset: Dataset) -> DataFrame:
        name = F.lit(dataset.name)
        record_id = F.col("record_key").alias("record_id")
        records = warehouse.raw(dataset).records()
        return records.select(name.alias("dataset"), record_id, "stamp", field_count())

    return reduce(DataFrame.union, map(read_stored_records, LOAD_ORDER))


def load_with_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Load transactions with a lookback window to capture rows committed later than their timestamp.

    Returns one row per transaction read, labelled as inserted, changed or unchanged.
    ``recovered`` flags the inserts and changes that a load without ``lookback`` would have missed.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [TRANSACTIONS], warehouse_dir).raw(
        TRANSACTIONS
    )
    version_before = raw.table.version()
    report = load_table(raw, exports.transactions(), LoadOptions(lookback=lookback))

    batch = raw.table.upserted_since(version_before)
    replaced_records = semi_join(raw.table.read(version_before), batch, ["record_key"])
    row_struct = F.struct(*TRANSACTION_COLUMNS)
    previous_df = read_fields(replaced_records, TRANSACTION_FIELDS).select(
        "txn_id", row_struct.alias("old")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") == row_struct, "unchanged")
        .otherwise("changed")
    )
    is_late = F.col("updated_at") <= F.lit(report.before.watermark)
    return (
        join_dimension(read_fields(batch, TRANSACTION_FIELDS), previous_df, "txn_id")
        .select("txn_id", "updated_at", action.alias("merge_action"))
        .withColumn("recovered", is_late & (F.col("merge_action") != "unchanged"))
    )

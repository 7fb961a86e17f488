"""Load simulations on a copy of the warehouse: idempotency, failure recovery and schedule replay."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from floodmark.datasets import (
    COMMIT_ORDER,
    EXPORT_TIME,
    LOAD_ORDER,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
    Dataset,
)
from floodmark.functions.columns import union_with_label, present
from floodmark.functions.times import EPOCH
from floodmark.operators.incremental import LoadOptions, load_table
from floodmark.operators.keyed import latest_per_key
from floodmark.plans.loading.loads import (
    exported_sources,
    load_all,
    load_sequentially,
    init_warehouse_from_exports,
)
from floodmark.session import create_local_dataframe
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize
from floodmark.storage.warehouse import RawTable

WEEKLY_RUNS = tuple(EXPORT_TIME + timedelta(weeks=week) for week in range(4))


class InjectedFailure(Exception):
    """Raised deliberately to test recovery from a failed load."""


def rerun_without_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Show that the load is idempotent when the sources have not changed.

    Loads the same sources on two consecutive days. For each run and dataset, ``wrote`` indicates
    whether a new raw table version was committed; it should be false on the second day.
    """
    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(exports, LOAD_ORDER)
    sources = exported_sources(exports)
    rows = []
    for run_no, start_time in enumerate(
        [run_time, run_time + timedelta(days=1)], start=1
    ):
        versions = {
            dataset: warehouse.raw(dataset).table.version() for dataset in LOAD_ORDER
        }
        for report in load_all(warehouse, sources, start_time):
            has_new_version = (
                warehouse.raw(report.dataset).table.version()
                != versions[report.dataset]
            )
            counts = report.merged, report.after.row_count
            rows.append(
                (
                    run_no,
                    report.dataset.name,
                    report.before.watermark,
                    *counts,
                    has_new_version,
                )
            )
    schema = """
        run_no int, dataset string, watermark timestamp, merged bigint, rows_after bigint,
        wrote boolean
    """
    return create_local_dataframe(spark, rows, schema)


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = EXPORT_TIME,
    fail_at: Dataset = TRANSACTIONS,
) -> DataFrame:
    """Show that a retry is enough to recover from a failed load.

    The first attempt has a failure injected after ``fail_at`` is staged but before it is merged; the
    retry starts an hour later. Returns the reader-visible state of every raw table after each attempt.
    """

    def inject_failure(dataset: Dataset, _batch: DataFrame) -> None:
        if dataset == fail_at:
            raise InjectedFailure(dataset.name)

    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(exports, LOAD_ORDER)
    sources = exported_sources(exports)
    attempts = {
        "stopped": (run_time, LoadOptions(before_merge=inject_failure)),
        "resumed": (run_time + timedelta(hours=1), LoadOptions()),
    }
    states_by_phase = {}
    for phase, (start_time, options) in attempts.items():
        merged_counts = dict.fromkeys(LOAD_ORDER, 0)
        with suppress(InjectedFailure):
            for report in load_sequentially(warehouse, sources, start_time, options):
                merged_counts[report.dataset] = report.merged
        states = {
            dataset.name: _read_table_state(
                warehouse.raw(dataset), merged_counts[dataset]
            )
            for dataset in LOAD_ORDER
        }
        states_by_phase[phase] = union_with_label("dataset", states)
    return union_with_label("phase", states_by_phase)


def _read_table_state(raw: RawTable, merged_count: int) -> DataFrame:
    """Return ``merged_count`` with the row count and watermark from the raw table's current files."""
    return raw.records().agg(
        F.lit(merged_count).cast("bigint").alias("merged"),
        F.count("*").alias("row_count"),
        F.coalesce(F.max("stamp"), F.lit(EPOCH)).alias("watermark"),
    )


def versions_by_run(
    snapshot: DataFrame, changes: DataFrame, runs: Sequence[datetime]
) -> DataFrame:
    """Return each transaction version visible to a run, valid for [``first_run``, ``next_run``).

    Run n reads the changes committed before ``runs[n - 1]``; an extra final run reads all changes.
    """
    missed_run_flags = [
        (F.col("committed_at") >= F.lit(start_time)).cast("int") for start_time in runs
    ]
    valid_changes = changes.where(present("txn_id")).withColumn(
        "first_run", sum(missed_run_flags, F.lit(1))
    )
    all_versions = valid_changes.unionByName(
        snapshot.withColumn("first_run", F.lit(1)), allowMissingColumns=True
    )
    visible_versions = latest_per_key(
        all_versions, ["txn_id", "first_run"], COMMIT_ORDER
    )
    # After deduplication, each transaction has at most one row per run.
    run_window = Window.partitionBy("txn_id").orderBy("first_run")
    next_run = F.lead("first_run", default=len(runs) + 2).over(run_window)
    return visible_versions.select(
        *TRANSACTION_COLUMNS, "first_run", next_run.alias("next_run")
    )


def count_missed_per_run(versions: DataFrame, upserts: Sequence[DataFrame]) -> Row:
    """Count the source rows visible to each run that are not stored with a matching timestamp after it.

    ``upserts`` holds the initial raw records, followed by the records upserted by each run. A single
    aggregation by key covers all runs.
    """
    # Use the minimum bigint as a sentinel for null timestamps, so that null means a missing row.
    timestamp_micros = F.coalesce(F.unix_micros("stamp"), F.lit(-(2**63)))
    source_events = versions.select(
        "txn_id", "updated_at", F.concat(F.lit("seen_"), "first_run")
    )
    events = source_events.toDF("record_key", "stamp", "event")
    for run_no, records in enumerate(upserts):
        events = events.union(
            records.select("record_key", "stamp", F.lit(f"stored_{run_no}"))
        )
    event_names = [
        f"{side}_{run_no}"
        for side in ("seen", "stored")
        for run_no in range(len(upserts))
    ]
    timestamp_aggs = [
        F.max(F.when(F.col("event") == name, timestamp_micros)).alias(name)
        for name in event_names
    ]

    def timestamp_as_of(run_no: int, side: str) -> Column:
        return F.coalesce(*(f"{side}_{i}" for i in range(run_no, -1, -1)))

    def count_missed(run_no: int) -> Column:
        source_ts = timestamp_as_of(run_no, "seen")
        stored_ts = timestamp_as_of(run_no, "stored")
        return F.count_if(source_ts.isNotNull() & ~source_ts.eqNullSafe(stored_ts))

    timestamps_by_key = events.groupBy("record_key").agg(*timestamp_aggs)
    return timestamps_by_key.agg(*map(count_missed, range(1, len(upserts)))).first()


def replay_scheduled_loads(
    spark: SparkSession, data_dir: str, runs: Sequence[datetime] = WEEKLY_RUNS
) -> DataFrame:
    """Replay a load schedule against the recorded change feed and report the changes it would miss.

    Loads a point-in-time snapshot of the transactions at each of ``runs`` and once more at the end.
    ``missed`` counts the rows visible to a run that are not stored with a matching timestamp
    after it.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [TRANSACTIONS]).raw(TRANSACTIONS)
    versions = versions_by_run(
        exports.transactions(), exports.table("transaction_changes"), runs
    )
    versions = materialize(versions, "versions").rows

    rows, upserts = [], [raw.records()]
    for run_no in range(1, len(runs) + 2):
        is_current = (F.col("first_run") <= run_no) & (F.col("next_run") > run_no)
        version_before = raw.table.version()
        report = load_table(
            raw, versions.where(is_current).select(*TRANSACTION_COLUMNS)
        )
        upserts.append(raw.table.upserted_since(version_before))
        counts = report.inserted, report.updated, report.after.row_count
        rows.append((run_no, report.before.watermark, *counts))
    missed_counts = count_missed_per_run(versions, upserts)
    schema = """
        run_no int, watermark timestamp, inserted bigint, updated bigint, rows_after bigint,
        missed bigint
    """
    return create_local_dataframe(
        spark, [(*row, n) for row, n in zip(rows, missed_counts, strict=True)], schema
    )

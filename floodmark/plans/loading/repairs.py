"""Repair gaps that watermark-based loads cannot detect: missing timestamps, hard deletes and late updates."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import (
    EXPORT_TIME,
    PLANS,
    TRANSACTION_FIELDS,
    TRANSACTIONS,
    USERS,
    Dataset,
)
from floodmark.functions.columns import present, quoted
from floodmark.functions.json_text import to_json_string, set_json_field
from floodmark.functions.payloads import Field, read_fields
from floodmark.functions.times import format_iso_timestamp
from floodmark.operators.batches import serialize_batch, build_row_batch
from floodmark.operators.documents import (
    backfill_timestamps,
    inspect_documents,
    is_timestamp_missing,
)
from floodmark.operators.keyed import semi_join, anti_join
from floodmark.plans.loading.loads import init_warehouse_from_exports
from floodmark.plans.quality.reconciliation import missed_changes
from floodmark.session import run_in_parallel
from floodmark.sources.exports import Exports
from floodmark.storage.scratch import materialize
from floodmark.storage.warehouse import RECORD_COLUMNS, RawTable, Warehouse


def fill_missing_timestamps(
    lines: DataFrame, dataset: Dataset, run_time: datetime
) -> DataFrame:
    """Return the lines that have an id, backfilling missing timestamps with ``run_time``."""
    documents = inspect_documents(lines, dataset).where(present("record_key"))
    backfilled_doc = set_json_field(
        F.col("doc"), dataset.stamp, to_json_string(F.col("stamp_text"))
    )
    doc = F.when(is_timestamp_missing(), backfilled_doc).otherwise(F.col("doc"))
    return backfill_timestamps(documents, F.lit(run_time)).select(
        "line_id", doc.alias("doc"), "record_key", "stamp_state", "stamp"
    )


def mark_removed(raw: RawTable, source: DataFrame, run_time: datetime) -> DataFrame:
    """Soft-delete the records whose key is no longer in ``source`` and return all such records.

    Update timestamps are preserved, so the watermark does not advance past any pending change.
    """
    source_keys = source.select(
        F.col(quoted(raw.dataset.key)).cast("string").alias("record_key")
    )
    deleted = anti_join(raw.records(), source_keys, ["record_key"])
    deleted = read_fields(deleted, [Field("deleted_at", "timestamp")], *RECORD_COLUMNS)
    needs_soft_delete = F.col("deleted_at").isNull()
    deleted = materialize(deleted, "removed", unmarked=F.count_if(needs_soft_delete))
    if deleted.measures["unmarked"]:
        updated_payload = set_json_field(
            F.col("data"),
            "deleted_at",
            to_json_string(format_iso_timestamp(F.lit(run_time))),
        )
        raw.amend(
            deleted.rows.where(needs_soft_delete).withColumn("data", updated_payload)
        )
    return deleted.rows.select(
        F.lit(raw.dataset.name).alias("dataset"),
        F.col("record_key").alias("record_id"),
        F.col("stamp").alias("updated_at"),
        F.coalesce("deleted_at", F.lit(run_time)).alias("deleted_at"),
        needs_soft_delete.alias("newly_marked"),
    )


def reload_missed(
    raw: RawTable, source: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Upsert the source rows that differ from their stored payloads but are behind the watermark.

    Returns their keys with the cause of each miss. Pending rows are deferred to the next load, so the
    watermark does not advance.
    """
    key = raw.dataset.key
    stored_df = read_fields(raw.payloads(), fields)
    missed = missed_changes(source, stored_df, key, raw.extent().watermark)
    missed = materialize(missed.where(F.col("cause") != "removed_at_source"), "missed")
    if missed.count:
        raw.merge(
            raw.stage(
                serialize_batch(
                    build_row_batch(semi_join(source, missed.rows, [key]), raw.dataset)
                )
            )
        )
    return missed.rows.select(key, "cause")


def backfill_document_stamps(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Write a copy of the user export with missing timestamps backfilled with ``run_time``.

    Watermark-based readers skip documents without a timestamp. Returns one row per line that has
    an id, with the original state of its timestamp. Null and unparseable timestamps are reported but
    left unchanged.
    """
    backfilled_df = fill_missing_timestamps(
        Exports(spark, data_dir).user_documents(), USERS, run_time
    )
    stored_df = (
        Warehouse(spark, warehouse_dir)
        .table("stamped_user_documents")
        .replace(backfilled_df)
    )
    column_renames = {"record_key": "user_id", "stamp": "last_updated_at"}
    return stored_df.drop("doc").withColumnsRenamed(column_renames)


def propagate_hard_deletes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Soft-delete the raw plans and transactions that were hard-deleted from their source.

    Upserts do not capture deletes, so these rows would otherwise stay live indefinitely. Returns one
    row per deleted key; ``newly_marked`` is false where ``deleted_at`` was already set.
    """
    exports = Exports(spark, data_dir)
    warehouse = init_warehouse_from_exports(
        exports, [PLANS, TRANSACTIONS], warehouse_dir
    )
    plans, transactions = run_in_parallel(
        spark,
        partial(mark_removed, warehouse.raw(PLANS), exports.plans(), run_time),
        partial(
            mark_removed, warehouse.raw(TRANSACTIONS), exports.transactions(), run_time
        ),
    )
    return plans.union(transactions)


def repair_missed_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the transactions that incremental loads can no longer pick up.

    Repairs the changes reported by ``find_missed_changes``, except for deletes. Returns one row per
    repaired transaction, with its newly stored values and the cause of the miss.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [TRANSACTIONS], warehouse_dir).raw(
        TRANSACTIONS
    )
    version_before = raw.table.version()
    causes = reload_missed(raw, exports.transactions(), TRANSACTION_FIELDS)
    return read_fields(
        raw.table.upserted_since(version_before), TRANSACTION_FIELDS
    ).join(causes, "txn_id")

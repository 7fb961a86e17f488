"""Keep the raw tables up to date, without letting stale, late-arriving records overwrite newer ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import TRANSACTION_FIELDS, TRANSACTIONS, USER_FIELDS, USERS
from floodmark.functions.payloads import field_count, read_fields
from floodmark.operators.batches import (
    build_document_batch,
    build_row_batch,
    stage_latest_records,
)
from floodmark.operators.documents import backfill_timestamps, inspect_documents
from floodmark.plans.loading.loads import init_warehouse_from_exports
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import RawTable, Warehouse
from floodmark.streaming.feeds import replay, filter_by_feed


def merge_newer(raw_table: RawTable, batch: DataFrame) -> None:
    """Upsert records that are newer than the stored ones by timestamp, breaking ties by ``change_id``.

    The comparison is deferred to read time, so write cost scales with batch size, not table size.
    """
    raw_table.create_if_missing()
    staged = stage_latest_records(raw_table, batch)
    if staged is not None:
        raw_table.table.offer(staged, ["stamp", "change_id"])


class RawTransactionSink:
    """Maintain the raw transaction table. Changes without a key or timestamp are quarantined."""

    feeds = ("transaction_changes",)

    def __init__(self, warehouse: Warehouse):
        self.raw = warehouse.raw(TRANSACTIONS)

    def apply(self, batch: DataFrame) -> None:
        merge_newer(
            self.raw,
            build_row_batch(
                filter_by_feed(batch, *self.feeds), TRANSACTIONS, from_feed=True
            ),
        )

    def read(self) -> DataFrame:
        return read_fields(self.raw.payloads(), TRANSACTION_FIELDS)


class RawUserSink:
    """Maintain the raw user table. A missing document timestamp defaults to the commit time."""

    feeds = ("user_changes",)

    def __init__(self, warehouse: Warehouse):
        self.raw = warehouse.raw(USERS)

    def apply(self, batch: DataFrame) -> None:
        documents = inspect_documents(filter_by_feed(batch, *self.feeds), USERS)
        backfilled = backfill_timestamps(documents, F.col("committed_at"))
        merge_newer(self.raw, build_document_batch(backfilled, USERS, from_feed=True))

    def read(self) -> DataFrame:
        return read_fields(self.raw.payloads(), USER_FIELDS, field_count())


def stream_upsert_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the transaction feed into the raw table and return its contents.

    The record with the latest timestamp is kept, regardless of arrival order. On a tie, a change
    event takes precedence over the initial payload, and a higher ``change_id`` over a lower one.
    """
    exports = Exports(spark, data_dir)
    return replay(
        exports,
        RawTransactionSink(
            init_warehouse_from_exports(exports, [TRANSACTIONS], warehouse_dir)
        ),
    )


def stream_load_user_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the user feed into the raw table and return its contents.

    Documents are stored in full and, as with transactions, the latest by timestamp is kept.
    Documents with no ID, or with a null or unparseable timestamp, are quarantined.
    """
    exports = Exports(spark, data_dir)
    return replay(
        exports,
        RawUserSink(init_warehouse_from_exports(exports, [USERS], warehouse_dir)),
    )

"""Upsert an entire change feed into a raw table as one batch that may contain duplicate or invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import TRANSACTION_FIELDS, TRANSACTIONS, USER_FIELDS, USERS
from floodmark.functions.payloads import field_count, read_fields
from floodmark.operators.incremental import merge_documents, merge_rows
from floodmark.operators.keyed import flag_existing_keys, upsert_rows
from floodmark.plans.loading.loads import init_warehouse_from_exports
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import RawTable


def with_merge_actions(raw: RawTable, since_version: int) -> DataFrame:
    """Return the raw records, each labelled as inserted, replaced or kept since ``since_version``."""
    previous_df = raw.table.read(since_version)
    upserts = raw.table.upserted_since(since_version)
    action = F.when(F.col("existed"), "replaced").otherwise("inserted")
    changes_df = flag_existing_keys(
        upserts, previous_df, "record_key", into="existed"
    ).withColumn("merge_action", action)
    base_df = previous_df.withColumn("merge_action", F.lit("kept"))
    return upsert_rows(
        base_df, changes_df.drop("existed"), ["record_key"], replaced=upserts
    )


def merge_transaction_batch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the entire transaction change feed to the raw table in one upsert.

    For each id, the change with the latest timestamp, then the highest ``change_id``, overwrites the
    stored payload even if the stored one is newer. Changes without an id are rejected. Returns every
    stored transaction with its merge action.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [TRANSACTIONS], warehouse_dir).raw(
        TRANSACTIONS
    )
    version_before = raw.table.version()
    merge_rows(raw, exports.table("transaction_changes"))
    return read_fields(
        with_merge_actions(raw, version_before), TRANSACTION_FIELDS, "merge_action"
    )


def merge_user_batch(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the entire user change feed to the raw table in one upsert.

    Documents without a timestamp are accepted but rank lowest. Those that are malformed, have no id or
    have an unparseable timestamp are rejected. Returns every stored user with its merge action.
    """
    exports = Exports(spark, data_dir)
    raw = init_warehouse_from_exports(exports, [USERS], warehouse_dir).raw(USERS)
    version_before = raw.table.version()
    merge_documents(raw, exports.table("user_changes"))
    return read_fields(
        with_merge_actions(raw, version_before),
        USER_FIELDS,
        field_count(),
        "merge_action",
    )

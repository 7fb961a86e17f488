"""Convert rows and documents to a common batch schema for loading into a raw table.

A batch has the raw record columns plus ``position``, a tiebreaker for records with the same key and
timestamp, and ``problem``, the rejection reason (null for accepted records). Typed rows keep ``data``
as a struct until they are written, so rows dropped by deduplication are never serialized to JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from floodmark.datasets import COMMIT_ORDER, Dataset
from floodmark.functions.columns import quoted
from floodmark.functions.payloads import to_json_payload
from floodmark.functions.times import instant
from floodmark.operators.documents import normalize_document
from floodmark.operators.keyed import latest_per_key
from floodmark.session import run_in_parallel
from floodmark.storage.files import delete_if_owned
from floodmark.storage.scratch import WriteResult, materialize
from floodmark.storage.warehouse import RawTable


def get_change_timestamp(df: DataFrame, dataset: Dataset) -> Column:
    """Return the dataset's change timestamp, converted from a timestamp, date or ISO-8601 string column."""
    timestamp = F.col(quoted(dataset.stamp))
    is_string = isinstance(df.schema[dataset.stamp].dataType, StringType)
    return instant(timestamp) if is_string else timestamp.cast("timestamp")


def build_row_batch(
    df: DataFrame,
    dataset: Dataset,
    *,
    from_feed: bool = False,
    require_stamp: bool = True
) -> DataFrame:
    """Build a batch from typed rows. Change feed metadata is used for ordering and excluded from the payload."""
    key = F.col(quoted(dataset.key)).cast("string")
    timestamp = get_change_timestamp(df, dataset)
    payload_cols = [
        quoted(name) for name in df.columns if not (from_feed and name in COMMIT_ORDER)
    ]
    rejection_reason = F.when(key.isNull(), "no_key")
    if require_stamp:
        rejection_reason = rejection_reason.when(timestamp.isNull(), "no_stamp")
    return df.select(
        key.alias("record_key"),
        timestamp.alias("stamp"),
        _change_id(from_feed).alias("change_id"),
        F.struct(*payload_cols).alias("data"),
        _change_id(from_feed).alias("position"),
        rejection_reason.alias("problem"),
    )


def build_document_batch(
    documents_df: DataFrame,
    dataset: Dataset,
    *,
    from_feed: bool = False,
    require_stamp: bool = True
) -> DataFrame:
    """Build a batch from inspected documents. Rejected documents keep their original line in ``data``."""
    rejection_reason = (
        F.when(F.col("document").isNull(), "broken")
        .when(F.col("record_key").isNull(), "no_key")
        .when(F.col("stamp_state") == "unreadable", "unreadable_stamp")
    )
    if require_stamp:
        rejection_reason = rejection_reason.when(F.col("stamp").isNull(), "no_stamp")
    return documents_df.withColumn("problem", rejection_reason).select(
        "record_key",
        "stamp",
        _change_id(from_feed).alias("change_id"),
        F.when(is_accepted(), normalize_document(dataset))
        .otherwise(F.col("doc"))
        .alias("data"),
        F.col("change_id" if from_feed else "line_id").alias("position"),
        "problem",
        "stamp_state",
    )


def is_accepted() -> Column:
    return F.col("problem").isNull()


def serialize_batch(batch_df: DataFrame) -> DataFrame:
    """Serialize the batch's ``data`` column to JSON if it is a struct."""
    dtype = batch_df.schema["data"].dataType
    return (
        batch_df.withColumn("data", to_json_payload(dtype, F.col("data")))
        if isinstance(dtype, StructType)
        else batch_df
    )


def stage_latest_records(
    raw_table: RawTable, batch_df: DataFrame
) -> WriteResult | None:
    """Stage the latest accepted record per key and quarantine rejected records in parallel.

    The source is read once and materialized to scratch storage. That write also counts accepted and
    rejected records, so either warehouse write can be skipped when it would be empty.
    """
    extract = materialize(batch_df, "batch", refused=F.count("problem"))
    rejected_count = extract.measures["refused"]
    latest_df = latest_per_key(
        extract.rows.where(is_accepted()), ["record_key"], ["stamp", "position"]
    )
    staged, _ = run_in_parallel(
        batch_df.sparkSession,
        lambda: (
            raw_table.stage(serialize_batch(latest_df))
            if extract.count > rejected_count
            else None
        ),
        lambda: (
            raw_table.set_aside(serialize_batch(extract.rows.where(~is_accepted())))
            if rejected_count
            else None
        ),
    )
    delete_if_owned(batch_df.sparkSession, extract.path)
    return staged


def _change_id(from_feed: bool) -> Column:
    return F.col("change_id") if from_feed else F.lit(None).cast("bigint")

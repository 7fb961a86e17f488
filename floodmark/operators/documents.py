"""Parse and normalize schemaless documents exported from a document store as JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.datasets import Dataset
from floodmark.functions.columns import computed_once
from floodmark.functions.json_text import to_json_string, set_json_field
from floodmark.functions.json_values import (
    get_integer_text,
    get_json_field,
    parse_json_objects,
    get_string_value,
)
from floodmark.functions.times import instant, format_iso_timestamp


def document_id(dataset: Dataset) -> Column:
    """Extract the key of ``document`` as a string. Supports strings, integers and ``$oid`` wrappers."""
    value = get_json_field(F.col("document"), dataset.key)
    return F.coalesce(
        get_string_value(get_json_field(value, "$oid")),
        get_string_value(value),
        get_integer_text(value),
    )


def identify_documents(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse ``doc`` into ``document`` and add ``record_key``, which is null if the key is missing."""
    return computed_once(
        parse_json_objects(lines_df, "doc"), record_key=document_id(dataset)
    )


def inspect_documents(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse documents and extract their keys and change timestamps (plain or wrapped in ``$date``).

    Adds ``stamp_text``, the parsed timestamp ``stamp``, and ``stamp_state``: absent, explicit_null,
    present or unreadable.
    """
    timestamp_field = get_json_field(F.col("document"), dataset.stamp)
    timestamp_text = get_string_value(
        F.coalesce(get_json_field(timestamp_field, "$date"), timestamp_field)
    )
    timestamp_state = (
        F.when(F.col("stamp").isNotNull(), "present")
        .when(timestamp_field.isNull(), "absent")
        .when(F.is_variant_null(timestamp_field), "explicit_null")
        .otherwise("unreadable")
    )
    documents_df = identify_documents(lines_df, dataset).withColumn(
        "stamp_text", timestamp_text
    )
    timestamped_df = computed_once(documents_df, stamp=instant(F.col("stamp_text")))
    return timestamped_df.withColumn("stamp_state", timestamp_state)


def is_timestamp_missing() -> Column:
    """Return whether an inspected document has no timestamp field. An explicit null is not considered missing."""
    return F.col("stamp_state") == "absent"


def backfill_timestamps(documents_df: DataFrame, timestamp: Column) -> DataFrame:
    """Set ``timestamp`` on inspected documents that have no timestamp field. ``stamp_state`` is unchanged."""
    return documents_df.withColumns(
        {
            "stamp": F.when(is_timestamp_missing(), timestamp).otherwise(
                F.col("stamp")
            ),
            "stamp_text": F.when(
                is_timestamp_missing(), format_iso_timestamp(timestamp)
            ).otherwise(F.col("stamp_text")),
        }
    )


def normalize_document(dataset: Dataset) -> Column:
    """Return an inspected document's original JSON with its ID and timestamp rewritten as plain strings."""
    payload = F.col("doc")
    for field_name, source_col in {
        dataset.key: "record_key",
        dataset.stamp: "stamp_text",
    }.items():
        is_string = get_string_value(
            get_json_field(F.col("document"), field_name)
        ).isNotNull()
        payload = set_json_field(
            payload, field_name, F.when(~is_string, to_json_string(F.col(source_col)))
        )
    return payload

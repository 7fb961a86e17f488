"""Ingest unvalidated JSON Lines extracts from a legacy system."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from floodmark.operators.validation import validate_lines
from floodmark.plans.marts.models import MODEL_TYPES
from floodmark.session import cached
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import Warehouse

# Decimals must fit the marts' decimal types; timestamps remain timezone-aware.
LINE_FIELDS = tuple(
    replace(field, type=MODEL_TYPES[field.type]) if field.is_decimal else field
    for field in TRANSACTION_FIELDS
)


def validate_transactions(lines: DataFrame) -> DataFrame:
    """Add typed fields and any rejection ``reason`` to the lines (``line_id``, ``file_name``, ``body``)."""
    return validate_lines(lines, "body", LINE_FIELDS, key="txn_id")


def latest_versions(validated: DataFrame) -> DataFrame:
    """Return the latest valid line per transaction by ``updated_at``, then by highest ``line_id``."""
    value_columns = [
        name for name in (*TRANSACTION_COLUMNS, "file_name") if name != "txn_id"
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct("updated_at", "line_id"))
    return (
        validated.where(F.col("reason").isNull())
        .groupBy("txn_id")
        .agg(latest.alias("latest"), F.count("*").alias("line_count"))
        .select("txn_id", "latest.*", "line_count")
    )


def quarantine(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Quarantine rejected lines unchanged. Upserting on file name and line id prevents duplicates."""
    rejected = validated.where(F.col("reason").isNotNull())
    table = warehouse.table("quarantined_transaction_lines", "file_name", "line_id")
    table.upsert(rejected.select("line_id", "file_name", "reason", "body"))
    return table.read()


def ingest(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Validate the lines once, quarantine invalid ones and deduplicate the rest into a typed table."""
    validated = validate_transactions(lines)
    body_if_rejected = F.when(F.col("reason").isNotNull(), F.col("body"))
    with cached(validated.withColumn("body", body_if_rejected)) as cached_lines:
        quarantine(warehouse, cached_lines)
        return warehouse.table("ingested_transactions").replace(
            latest_versions(cached_lines)
        )


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest unvalidated extracts into a typed table with one row per transaction.

    Invalid lines are quarantined, and the latest valid line is kept for each id. ``file_name`` is
    that line's source file and ``line_count`` is the number of valid lines for the id.
    """
    lines = Exports(spark, data_dir).table("transaction_lines")
    return ingest(Warehouse(spark, warehouse_dir), lines)


def quarantine_transaction_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the extract lines that fail validation, so they can be sent back upstream.

    Each line is stored unchanged with the first applicable rejection reason: not a JSON object,
    a missing id, or an amount, rate or timestamp that cannot be cast.
    """
    lines = Exports(spark, data_dir).table("transaction_lines")
    return quarantine(Warehouse(spark, warehouse_dir), validate_transactions(lines))

"""Reconcile raw tables with their sources and report whether the next load will fix each mismatch."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import PLAN_FIELDS, PLANS, TRANSACTION_FIELDS, TRANSACTIONS
from floodmark.functions.columns import union_with_label
from floodmark.functions.money import difference, is_live, total
from floodmark.functions.payloads import read_fields
from floodmark.functions.times import EPOCH
from floodmark.sources.exports import Exports


def find_mismatches(source: DataFrame, raw: DataFrame, key: str) -> DataFrame:
    """Return keys whose rows differ or exist on one side only, with ``source`` and ``raw`` structs."""
    value_struct = F.struct(*(name for name in source.columns if name != key))
    joined = source.select(key, value_struct.alias("source")).join(
        raw.select(key, value_struct.alias("raw")), key, "full"
    )
    return joined.where(~F.col("source").eqNullSafe(F.col("raw")))


def _is_pending(watermark: datetime) -> Column:
    return F.coalesce(F.col("source.updated_at") > F.lit(watermark), F.lit(False))


def missed_changes(
    source: DataFrame, raw: DataFrame, key: str, watermark: datetime
) -> DataFrame:
    """Return the mismatches that incremental loads from ``watermark`` will miss, with their causes."""
    source_ts = F.col("source.updated_at")
    raw_ts = F.col("raw.updated_at")
    cause = (
        F.when(F.col("source").isNull(), "removed_at_source")
        .when(source_ts.isNull() | (source_ts <= F.lit(EPOCH)), "unusable_stamp")
        .when(F.col("raw").isNull(), "late_insert")
        .when(~source_ts.eqNullSafe(raw_ts), "late_update")
        .otherwise("unstamped_edit")
    )
    missed = find_mismatches(source, raw, key).where(~_is_pending(watermark))
    timestamp_columns = source_ts.alias("source_updated_at"), raw_ts.alias(
        "raw_updated_at"
    )
    return missed.select(key, cause.alias("cause"), *timestamp_columns)


def field_differences(
    source: DataFrame, raw: DataFrame, key: str, watermark: datetime
) -> DataFrame:
    """Return every mismatch with the names of the columns that differ."""
    mismatch_type = (
        F.when(F.col("raw").isNull(), "only_in_source")
        .when(F.col("source").isNull(), "only_in_raw")
        .otherwise("values_differ")
    )
    differing_columns = [
        F.when(~F.col("source")[name].eqNullSafe(F.col("raw")[name]), name)
        for name in source.columns
        if name != key
    ]
    return find_mismatches(source, raw, key).select(
        key,
        mismatch_type.alias("difference"),
        F.when(
            mismatch_type == "values_differ", F.concat_ws(",", *differing_columns)
        ).alias("differing_columns"),
        _is_pending(watermark).alias("next_load_fixes"),
    )


def daily_control_totals(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Count and sum both sides' non-deleted transactions by day and currency in one aggregation."""
    in_source = F.col("origin") == "source"
    in_raw = F.col("origin") == "raw"
    counts_match = F.col("source_count") == F.col("raw_count")
    return (
        union_with_label("origin", {"source": source, "raw": raw})
        .where(is_live())
        .groupBy(F.to_date("txn_timestamp").alias("txn_day"), "currency")
        .agg(
            F.count_if(in_source).alias("source_count"),
            F.count_if(in_raw).alias("raw_count"),
            total(F.when(in_source, F.col("amount"))).alias("source_amount"),
            total(F.when(in_raw, F.col("amount"))).alias("raw_amount"),
        )
        .withColumn("amount_gap", difference("source_amount", "raw_amount"))
        .withColumn("in_balance", counts_match & (F.col("amount_gap") == 0))
    )


def find_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw transaction mismatches that incremental loads will not fix.

    Rows pending the next load are excluded. The ``cause`` of each remaining mismatch is a hard
    delete, an invalid timestamp, a late insert or update, or an edit that left ``updated_at`` as is.
    """
    exports = Exports(spark, data_dir)
    raw = read_fields(exports.payloads(TRANSACTIONS), TRANSACTION_FIELDS)
    return missed_changes(
        exports.transactions(), raw, "txn_id", exports.watermark(TRANSACTIONS)
    )


def reconcile_plan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each plan whose raw payload is missing, orphaned or stale.

    Values are compared after parsing, so a different UTC offset or a quoted number is not a
    mismatch. ``next_load_fixes`` distinguishes normal backlog from data loss.
    """
    exports = Exports(spark, data_dir)
    raw = read_fields(exports.payloads(PLANS), PLAN_FIELDS)
    return field_differences(exports.plans(), raw, "plan_id", exports.watermark(PLANS))


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that source and raw transaction totals match for every day and currency.

    Soft-deleted rows are excluded, days are in UTC, and amounts are summed unrounded regardless of
    buy or sell side.
    """
    exports = Exports(spark, data_dir)
    raw = read_fields(exports.payloads(TRANSACTIONS), TRANSACTION_FIELDS)
    return daily_control_totals(exports.transactions(), raw)

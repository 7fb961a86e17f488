"""Measure load lag, late-arriving writes and the UTC offsets of source timestamps."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodmark.datasets import PLANS, TRANSACTIONS, USERS
from floodmark.functions.columns import union_with_label, present
from floodmark.functions.payloads import Field, read_fields
from floodmark.functions.times import (
    EPOCH,
    to_micros,
    micros_between,
    truncate_to_month,
    offset_minutes,
)
from floodmark.operators.documents import inspect_documents
from floodmark.session import run_in_parallel
from floodmark.sources.exports import Exports

# Each bucket's inclusive upper bound on the delay between a write's updated_at and committed_at.
DELAY_CLASSES = {
    "within_minute": timedelta(minutes=1),
    "within_hour": timedelta(hours=1),
    "within_day": timedelta(days=1),
    "within_week": timedelta(weeks=1),
}


def measure_backlog(timestamps: DataFrame, watermark: datetime) -> DataFrame:
    """Compare single-column source ``timestamps`` with a watermark and return one row of metrics."""
    source_ts = F.col(timestamps.columns[0])
    watermark_ts = F.lit(watermark)
    return timestamps.agg(
        watermark_ts.alias("watermark"),
        F.max(source_ts).alias("newest_source_stamp"),
        F.greatest(micros_between(watermark_ts, F.max(source_ts)), F.lit(0)).alias(
            "lag_micros"
        ),
        F.count("*").alias("source_count"),
        F.count_if(source_ts > watermark_ts).alias("pending_count"),
        F.count_if(source_ts == watermark_ts).alias("on_watermark_count"),
        F.count_if(source_ts.isNull()).alias("unstamped_count"),
        F.count_if(source_ts <= F.lit(EPOCH)).alias("too_old_count"),
    )


def classify_write_delays(writes: DataFrame) -> DataFrame:
    """Bucket each feed's distinct writes by the delay from ``updated_at`` to ``committed_at``."""
    delay = F.col("delay")
    delay_class = F.when(delay.isNull(), "no_stamp").when(delay < 0, "ahead")
    for name, max_delay in DELAY_CLASSES.items():
        delay_class = delay_class.when(delay <= to_micros(max_delay), name)
    # Each window partition has only one row per delay bucket.
    write_share = F.col("write_count") / F.sum("write_count").over(
        Window.partitionBy("feed")
    )
    return (
        writes.select(
            "feed",
            "change_id",
            micros_between("updated_at", "committed_at").alias("delay"),
        )
        .distinct()
        .groupBy("feed", delay_class.otherwise("later").alias("delay_class"))
        .agg(F.count("*").alias("write_count"), F.max(delay).alias("max_delay_micros"))
        .select(
            "feed",
            "delay_class",
            "write_count",
            write_share.alias("write_share"),
            "max_delay_micros",
        )
    )


def audit_offsets(payloads: DataFrame, timestamp_field: str) -> DataFrame:
    """For each UTC offset, count the timestamps whose day or month changes if it is dropped."""
    ts_string = F.col("text")
    local_ts = F.col("wall_clock")
    utc_ts = F.col("instant")
    return (
        read_fields(payloads, [Field("text", "string", stored_as=timestamp_field)])
        .where(present("text"))
        .select(
            offset_minutes(ts_string).alias("offset_minutes"),
            ts_string.cast("timestamp_ntz").alias("wall_clock"),
            ts_string.cast("timestamp").alias("instant"),
        )
        .groupBy("offset_minutes")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.to_date(local_ts) != F.to_date(utc_ts)).alias(
                "other_day_count"
            ),
            F.count_if(truncate_to_month(local_ts) != truncate_to_month(utc_ts)).alias(
                "other_month_count"
            ),
            F.max(local_ts).alias("newest_wall_clock"),
            F.max(utc_ts).alias("newest_instant"),
        )
    )


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of source records without loading them.

    Returns one row per dataset: the lag between the watermark and the latest source timestamp, the
    number of pending records, and the number whose timestamp no load can select.
    """
    exports = Exports(spark, data_dir)
    documents = inspect_documents(exports.user_documents(), USERS).where(
        present("record_key")
    )
    timestamps = {
        USERS: documents.select("stamp"),
        TRANSACTIONS: exports.transactions().select(TRANSACTIONS.stamp),
        PLANS: exports.plans().select(PLANS.stamp),
    }
    watermarks = run_in_parallel(
        spark, *(partial(exports.watermark, dataset) for dataset in timestamps)
    )
    backlogs = {
        dataset.name: measure_backlog(timestamps[dataset], watermark)
        for dataset, watermark in zip(timestamps, watermarks, strict=True)
    }
    return union_with_label("dataset", backlogs)


def late_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between update and commit timestamps, which a lookback window must cover.

    Returns one row per feed and delay bucket, with its share of the feed's distinct writes and its
    maximum delay.
    """
    exports = Exports(spark, data_dir)
    feeds = {
        name: exports.table(name).select("change_id", "updated_at", "committed_at")
        for name in ("plan_changes", "transaction_changes")
    }
    return classify_write_delays(union_with_label("feed", feeds))


def audit_timestamp_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions whose day or month in the marts differs from UTC.

    The marts drop a timestamp's offset instead of converting to UTC. Returns one row per offset
    found in the raw table.
    """
    return audit_offsets(
        Exports(spark, data_dir).payloads(TRANSACTIONS), "txn_timestamp"
    )

"""Session settings that the jobs depend on, and small helpers for running Spark actions."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REQUIRED_SETTINGS = {
    # Interpret days, months and timestamps without an offset in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Invalid casts and overflows must fail the build instead of producing nulls.
    "spark.sql.ansi.enabled": "true",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions across tasks, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # zstd compresses JSON payloads much better than the default codec, at a similar speed.
    "spark.sql.parquet.compression.codec": "zstd",
    # Trigger skew join handling at lower thresholds than Spark's defaults.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a run report, without using Python workers."""
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from floodmark.storage.files import new_path
from floodmark.storage.layout import Layout


@dataclass(frozen=True)
class WriteResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    path: str
    layout: Layout
    rows: DataFrame
    count: int
    measures: dict[str, Any]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="floodmark-"))
        checkpoint_dir = context.getCheckpointDir()
    return new_path(
        f"{checkpoint_dir.rstrip('/')}/floodmark/{context.applicationId}", label
    )


def write_new(
    rows: DataFrame, path: str, layout: Layout = Layout(), /, **measures: Column
) -> WriteResult:
    """Write ``rows`` to a directory that must not exist, collecting metrics in the same pass.

    Metrics are observed in the final stage, where retried tasks are not double-counted.
    """
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    row_count = F.count("*").alias("_count")
    layout.write(
        layout.arrange(rows).observe(observation, row_count, *aggregates), path
    )
    metrics = observation.get
    materialized = layout.read(rows.sparkSession, rows.schema, path)
    return WriteResult(path, layout, materialized, metrics.pop("_count"), metrics)


def materialize(rows: DataFrame, label: str, **measures: Column) -> WriteResult:
    """Truncate the lineage of ``rows`` by writing them to scratch space."""
    return write_new(rows, scratch_path(rows.sparkSession, label), **measures)

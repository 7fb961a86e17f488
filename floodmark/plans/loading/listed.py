"""Scheduled load of the sources listed in a settings file."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import EXPORT_TIME, LOAD_ORDER
from floodmark.functions.columns import union_with_label
from floodmark.functions.payloads import field_count
from floodmark.plans.loading.loads import (
    exported_sources,
    load_all,
    build_load_report,
    init_warehouse_from_exports,
)
from floodmark.plans.loading.merges import with_merge_actions
from floodmark.settings import read_datasets
from floodmark.sources.exports import Exports

LISTED_SOURCES = Path(__file__).with_name("listed_sources.toml")


def load_listed_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: str | Path = LISTED_SOURCES,
    run_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Load every source listed in ``settings`` and return each stored record with its merge action.

    Adding a source only requires a settings entry; its raw table starts empty. The merge action is
    inserted, replaced or kept. The run's watermarks and counts are written to the ``load_report`` table.
    """
    exports = Exports(spark, data_dir)
    datasets = read_datasets(settings)
    warehouse = init_warehouse_from_exports(
        exports,
        [dataset for dataset in datasets if dataset in LOAD_ORDER],
        warehouse_dir,
    )
    raw_tables = [warehouse.raw(dataset) for dataset in datasets]
    for raw in raw_tables:
        raw.create_if_missing()
    versions = [raw.table.version() for raw in raw_tables]
    reports = load_all(warehouse, exported_sources(exports, datasets), run_time)
    warehouse.table("load_report").replace(build_load_report(spark, reports))
    records_by_dataset = {
        raw.dataset.name: with_merge_actions(raw, version_before).select(
            F.lit(load_order).alias("load_order"),
            F.col("record_key").alias("record_id"),
            "stamp",
            field_count(),
            "merge_action",
        )
        for load_order, (raw, version_before) in enumerate(
            zip(raw_tables, versions), start=1
        )
    }
    return union_with_label("dataset", records_by_dataset)

"""Load directly from operational systems that are receiving concurrent writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from floodmark.datasets import LOAD_ORDER, Dataset
from floodmark.operators.incremental import (
    LoadOptions,
    LoadReport,
    load_documents,
    load_table,
)
from floodmark.sources.database import Database
from floodmark.sources.document_store import DocumentStore
from floodmark.sources.json_lines import read_json_lines
from floodmark.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LiveSources:
    """The source database for tables, and a document store or JSON Lines directory for users."""

    database: Database
    users: DocumentStore | str
    connections: int = 8


def load_live(
    warehouse: Warehouse,
    sources: LiveSources,
    run_time: datetime,
    lookback: timedelta = timedelta(0),
    datasets: Sequence[Dataset] = LOAD_ORDER,
) -> list[LoadReport]:
    """Load ``datasets`` sequentially, up to ``run_time``.

    Parallel read connections do not share a snapshot, so records timestamped after the run started are
    deferred to the next run. ``lookback`` should cover the maximum lag from a timestamp to its commit.
    """
    options = LoadOptions(lookback=lookback, until=run_time)

    def load_dataset(dataset: Dataset) -> LoadReport:
        raw = warehouse.raw(dataset)
        if dataset.documents:
            raw.create_if_missing()
            lines = _user_lines(
                warehouse, sources, dataset.stamp, raw.extent().watermark - lookback
            )
            return load_documents(raw, lines, run_time, options)
        bounds = sources.database.key_bounds(
            warehouse.spark, dataset.name, dataset.key, sources.connections
        )
        source_df = sources.database.read(
            warehouse.spark, dataset.name, dataset.key, bounds
        )
        return load_table(raw, source_df, options)

    return [load_dataset(dataset) for dataset in datasets]


def _user_lines(
    warehouse: Warehouse, sources: LiveSources, timestamp_field: str, since: datetime
) -> DataFrame:
    if isinstance(sources.users, DocumentStore):
        return sources.users.read(warehouse.spark, timestamp_field, since)
    return read_json_lines(warehouse.spark, sources.users)

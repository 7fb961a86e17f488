"""The warehouse: a folder with one raw table per dataset, and the tables derived from them."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.datasets import Dataset
from floodmark.functions.times import from_micros, strip_utc_offset
from floodmark.operators.keyed import anti_join
from floodmark.publishing import refresh_view
from floodmark.session import configure
from floodmark.storage.files import Folder
from floodmark.storage.scratch import WriteResult, scratch_path
from floodmark.storage.table import Table

# A raw table has one payload column, ``data``. Its files also store each payload's key, timestamp
# and source change ID (if any), so merges never need to read or parse stored payloads.
RECORD_SCHEMA = "record_key string, stamp timestamp, change_id bigint, data string"
RECORD_COLUMNS = ("record_key", "stamp", "change_id", "data")


class RawTables(Protocol):
    """Interface for looking up a dataset's raw table in a warehouse or an export folder."""

    def payloads(self, dataset: Dataset) -> DataFrame: ...

    def watermark(self, dataset: Dataset) -> datetime: ...


@dataclass(frozen=True)
class Extent:
    """The row count and maximum timestamp (in microseconds) of a set of records."""

    row_count: int
    newest_micros: int | None

    @property
    def watermark(self) -> datetime:
        """The maximum timestamp, or the epoch if there is none, so the initial load is a full load."""
        return from_micros(self.newest_micros or 0)

    def __add__(self, other: "Extent") -> "Extent":
        timestamps = [
            extent.newest_micros
            for extent in (self, other)
            if extent.newest_micros is not None
        ]
        return Extent(self.row_count + other.row_count, max(timestamps, default=None))


def compute_extent(records: DataFrame) -> Extent:
    return Extent(*records.agg(F.count("*"), _max_timestamp_micros()).first())


def index_payloads(payloads: DataFrame, dataset: Dataset) -> DataFrame:
    """Build raw records by extracting the key and timestamp from ``data``. Timestamps must be valid."""
    extracted_fields = F.json_tuple("data", dataset.key, dataset.stamp).alias(
        "record_key", "stamp"
    )
    return payloads.select(extracted_fields, "data").select(
        "record_key",
        strip_utc_offset(F.col("stamp")).cast("timestamp").alias("stamp"),
        F.lit(None).cast("bigint").alias("change_id"),
        "data",
    )


class RawTable:
    """Storage for a dataset's latest full record per key, and for its rejected records."""

    def __init__(self, warehouse: "Warehouse", dataset: Dataset):
        self.dataset = dataset
        self.table = warehouse.table(dataset.raw_table, "record_key")
        self.rejects = warehouse.table(f"{dataset.raw_table}_rejects", "reject_id")

    def create_if_missing(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        return self.table.create_if_missing(RECORD_SCHEMA)

    def import_if_missing(self, payloads: DataFrame) -> None:
        """Initialize the table from an external raw table. Do nothing if it already exists."""
        if not self.table.exists():
            staged = self.stage(index_payloads(payloads, self.dataset))
            self.table.replace(staged, row_count=staged.count, **staged.measures)

    def payloads(self) -> DataFrame:
        return self.table.read().select("data")

    def records(self) -> DataFrame:
        return self.table.read()

    def extent(self) -> Extent:
        """Return the row count and watermark from commit metadata, falling back to a table scan."""
        commit = self.table.commit()
        if not commit.folders:
            return Extent(0, None)
        return (
            Extent(**commit.notes) if commit.notes else compute_extent(self.records())
        )

    def stage(self, records: DataFrame) -> WriteResult:
        """Stage a batch for ``merge``. Records must be unique by key."""
        return self.table.stage(
            records.select(*RECORD_COLUMNS), newest_micros=_max_timestamp_micros()
        )

    def merge(self, batch: WriteResult) -> Extent:
        """Upsert the staged records regardless of timestamp, and return the updated extent."""
        extent = Extent(batch.count, **batch.measures)
        if self.table.commit().folders:
            extent += compute_extent(
                anti_join(self.records(), batch.rows, ["record_key"])
            )
        self.table.upsert(
            batch, row_count=extent.row_count, newest_micros=extent.newest_micros
        )
        return extent

    def amend(self, records: DataFrame) -> None:
        """Update the payloads of existing records. Their keys and timestamps must be unchanged."""
        self.table.upsert(self.stage(records), **self.table.commit().notes)

    def set_aside(self, rejected: DataFrame) -> None:
        """Quarantine rejected records with their ``problem`` and first-seen ``position``.

        Records are deduplicated by content hash, since each export repeats them at a different position.
        """
        reject_id = F.sha2(F.to_json(F.struct("problem", "data")), 256).alias(
            "reject_id"
        )
        first_position = F.min("position").cast("string").alias("position")
        deduplicated = rejected.groupBy(reject_id, "problem", "data").agg(
            first_position
        )
        if not self.rejects.exists():
            self.rejects.replace(deduplicated)
            return
        new_rejects = anti_join(deduplicated, self.rejects.read(), ["reject_id"])
        if not new_rejects.isEmpty():
            self.rejects.upsert(new_rejects)


class Warehouse:
    """A collection of tables under ``path``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = configure(spark)
        self.path = (path or scratch_path(spark, "warehouse")).rstrip("/")

    def raw(self, dataset: Dataset) -> RawTable:
        return RawTable(self, dataset)

    def payloads(self, dataset: Dataset) -> DataFrame:
        return self.raw(dataset).payloads()

    def watermark(self, dataset: Dataset) -> datetime:
        return self.raw(dataset).extent().watermark

    def table(self, name: str, *key_columns: str) -> Table:
        return Table(
            self.spark,
            f"{self.path}/{name}",
            key_columns,
            on_commit=partial(refresh_view, self.path),
        )

    def tables(self) -> list[Table]:
        candidates = map(self.table, Folder(self.spark, self.path).subfolders())
        return [table for table in candidates if table.exists()]


def _max_timestamp_micros() -> Column:
    return F.unix_micros(F.max("stamp"))

"""An append-only Parquet archive of change feed records, partitioned by commit date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from floodmark.operators.keyed import anti_join
from floodmark.session import create_local_dataframe
from floodmark.storage.files import Folder, delete_if_owned, new_path


def commit_days(changes: DataFrame) -> list[date]:
    return changes.agg(F.collect_set(F.to_date("committed_at"))).first()[0]


class DailyArchive:
    """Stores each ``change_id`` exactly once, even with duplicate or late deliveries.

    Duplicates share the original's commit time, so deduplication scans only the batch's date partitions.
    Each attempt writes to its own hidden staging directory, and files move into the partitions only
    after the write completes. A retry sees only the files already moved and appends the missing records.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, commit_day date"
        self._folder = Folder(spark, path)
        self._folder.make(".")

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the changes committed on ``days``, or the entire archive by default."""
        reader = self.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        if days is None:
            return reader.parquet(self._folder.path)
        partitions = [f"commit_day={day}" for day in days]
        paths = [
            self._folder / partition
            for partition in partitions
            if self._folder.has(partition)
        ]
        return (
            reader.parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], self._schema)
        )

    def append_new(self, changes: DataFrame, days: Sequence[date]) -> None:
        """Append the ``changes`` not yet archived. ``days`` must cover all of their commit dates."""
        changes = changes.select(
            *self._columns, F.to_date("committed_at").alias("commit_day")
        )
        new_changes = anti_join(changes.distinct(), self.read(days), ["change_id"])
        # Rebalance so that a small partition gets one file while a large one is split across tasks.
        writer = new_changes.hint("rebalance", "commit_day").write.partitionBy(
            "commit_day"
        )
        writer.parquet(staging_path := new_path(self._folder.path, "_attempt"))
        staging_dir = staging_path.rpartition("/")[2]
        for partition in self._folder.subfolders(staging_dir):
            self._folder.make(partition)
            for file in self._folder.files(f"{staging_dir}/{partition}"):
                self._folder.rename(
                    f"{staging_dir}/{partition}/{file}", f"{partition}/{file}"
                )
        delete_if_owned(self.spark, staging_path)

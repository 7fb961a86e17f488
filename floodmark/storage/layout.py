"""Physical layout of a Parquet directory: unbucketed, or bucketed by key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from floodmark.functions.columns import sql_string_literal, quoted


@dataclass(frozen=True)
class Layout:
    """A bucketing spec. When ``buckets`` is set, a join on ``key`` shuffles only the other side."""

    key: Sequence[str] = ()
    buckets: int = 0

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per bucket, so that each bucket is written as a single file."""
        return rows.repartition(self.buckets, *self.key) if self.buckets else rows

    def write(self, rows: DataFrame, path: str) -> None:
        if not self.buckets:
            rows.write.parquet(path)
            return
        writer = rows.write.bucketBy(self.buckets, *self.key).sortBy(*self.key)
        with _temporary_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        if not self.buckets:
            return spark.read.schema(schema).parquet(path)
        key_sql = ", ".join(map(quoted, self.key))
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.buckets} BUCKETS "
                f"LOCATION {sql_string_literal(path)}"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in the catalog. Dropping an external table preserves its files.
    """
    table_name = f"floodmark_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

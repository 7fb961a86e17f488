"""Publish warehouse tables to the Spark catalog for SQL-only consumers.

Each table is exposed as a persistent view of its current version. The view is replaced after every
commit, so it never references uncommitted files. Views last as long as the catalog: permanently
with a metastore, and otherwise across all sessions until the application ends.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from floodmark.functions.columns import sql_string_literal, quoted
from floodmark.storage.files import Folder
from floodmark.storage.table import Table

_DATABASE_FILE = "database.txt"


def get_publish_database(spark: SparkSession, warehouse_dir: str) -> str | None:
    """Return the catalog database the warehouse is published to, or None if it is unpublished."""
    folder = Folder(spark, warehouse_dir)
    return folder.read_text(_DATABASE_FILE) if folder.has(_DATABASE_FILE) else None


def set_publish_database(
    spark: SparkSession, warehouse_dir: str, database: str
) -> None:
    """Record ``database`` in the warehouse as the publish target for future commits from any job."""
    if (existing_database := get_publish_database(spark, warehouse_dir)) is None:
        Folder(spark, warehouse_dir).publish_text(_DATABASE_FILE, database)
    elif existing_database != database:
        raise ValueError(f"{warehouse_dir} is already published in {existing_database}")


def refresh_view(warehouse_dir: str, table: Table) -> None:
    """Point a table's view at its current version, if its warehouse is published."""
    if database := get_publish_database(table.spark, warehouse_dir):
        location = sql_string_literal(f"{warehouse_dir}/catalog")
        table.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"
        )
        create_view(table.spark, database, table.name, table_query(table))


def create_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {query}")


def table_query(table: Table) -> str:
    """Build the SQL equivalent of ``table.read()`` for the table's current version."""
    commit = table.commit()
    schema = StructType.fromJson(commit.schema)

    def build_parquet_source(names: Sequence[str]) -> str:
        return "parquet." + quoted(
            table.path_of(names[0] if len(names) == 1 else "{" + ",".join(names) + "}")
        )

    if commit.base is None:
        null_columns = (
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    batches_sql = f"(SELECT *, _metadata.file_path AS _file FROM {build_parquet_source(commit.batches)})"
    return commit.query().format(
        base=build_parquet_source([commit.base]), batches=batches_sql
    )

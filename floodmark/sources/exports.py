"""Read Parquet exports of the source tables, their change feeds and the raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from floodmark.datasets import PLAN_FIELDS, TRANSACTION_FIELDS, Dataset
from floodmark.functions.payloads import build_schema_ddl
from floodmark.session import configure
from floodmark.storage.warehouse import Extent, compute_extent, index_payloads

_CHANGE_METADATA_SCHEMA = "change_id bigint, committed_at timestamp"

SCHEMAS = {
    "user_documents": "line_id bigint, doc string",
    "savings_plan": build_schema_ddl(PLAN_FIELDS),
    "savings_transaction": build_schema_ddl(TRANSACTION_FIELDS),
    "user_changes": f"{_CHANGE_METADATA_SCHEMA}, doc string",
    "plan_changes": f"{_CHANGE_METADATA_SCHEMA}, {build_schema_ddl(PLAN_FIELDS)}",
    "transaction_changes": f"{_CHANGE_METADATA_SCHEMA}, {build_schema_ddl(TRANSACTION_FIELDS)}",
    "transaction_lines": "line_id bigint, file_name string, body string",
    "staging_users": "data string",
    "staging_savings_plan": "data string",
    "staging_savings_transaction": "data string",
}


class Exports:
    """Read-only access to the tables in ``folder``, each a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def payloads(self, dataset: Dataset) -> DataFrame:
        return self.table(dataset.raw_table)

    def extent(self, dataset: Dataset) -> Extent:
        return compute_extent(index_payloads(self.payloads(dataset), dataset))

    def watermark(self, dataset: Dataset) -> datetime:
        return self.extent(dataset).watermark

    def user_documents(self) -> DataFrame:
        return self.table("user_documents")

    def plans(self) -> DataFrame:
        return self.table("savings_plan")

    def transactions(self) -> DataFrame:
        return self.table("savings_transaction")

"""Read a live document collection through the store's Spark connector."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmark.functions.times import EPOCH


@dataclass(frozen=True)
class DocumentStore:
    """A connector's format name and its options, such as the URI, database and collection."""

    options: Mapping[str, str] = field(repr=False)
    format: str = "mongodb"

    def read(
        self, spark: SparkSession, timestamp_field: str, since: datetime
    ) -> DataFrame:
        """Read full documents as (``line_id``, ``doc``) rows, skipping those known to be unchanged.

        The server-side filter excludes only documents whose ``timestamp_field`` is a date at or
        before ``since``. Missing or string timestamps are handled by the loader. IDs are unique
        within a collection, so rows need no ordering and ``line_id`` is constant.
        """
        reader = (
            spark.read.format(self.format).options(**self.options).schema("doc string")
        )
        documents = reader.option(
            "aggregation.pipeline", _build_incremental_pipeline(timestamp_field, since)
        ).load()
        return documents.select(F.lit(0).alias("line_id"), "doc")


def _build_incremental_pipeline(timestamp_field: str, since: datetime) -> str:
    millis = (since - EPOCH) // timedelta(milliseconds=1)
    unchanged_filter = {"$lte": {"$date": {"$numberLong": str(millis)}}}
    return json.dumps(
        [
            {"$match": {timestamp_field: {"$not": unchanged_filter}}},
            {"$project": {"doc": "$$ROOT"}},
        ]
    )

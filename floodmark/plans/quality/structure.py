"""Inspect unmodelled fields and detect schema drift in semi-structured records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodmark.datasets import TRANSACTIONS, USERS
from floodmark.functions.columns import union_with_label
from floodmark.functions.json_values import json_type, parse_json_objects
from floodmark.functions.payloads import Field, read_fields
from floodmark.operators.flatten import flatten
from floodmark.sources.exports import Exports


def compare_schemas(
    incoming: DataFrame, json_column: str, payloads: DataFrame
) -> DataFrame:
    """Count incoming records and raw payloads by top-level field and JSON type, and classify drift."""
    documents_by_side = {
        "incoming": parse_json_objects(incoming, json_column).select("document"),
        "raw": payloads.select(F.parse_json("data").alias("document")),
    }
    fields = incoming.sparkSession.tvf.variant_explode(F.col("document").outer())
    # Each window partition has only one row per JSON type.
    raw_has_field = F.sum("raw_count").over(Window.partitionBy("field_name")) > 0
    drift = (
        F.when(~raw_has_field, "new_field")
        .when(F.col("raw_count") == 0, "new_type")
        .when(F.col("incoming_count") == 0, "raw_only")
        .otherwise("none")
    )
    return (
        union_with_label("side", documents_by_side)
        .lateralJoin(fields)
        .groupBy(
            F.col("key").alias("field_name"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_count")
                for side in documents_by_side
            )
        )
        .withColumn("drift", drift)
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming fields and JSON types that are not yet present in the raw tables.

    Returns one row per dataset, top-level field and type, with incoming and raw counts. ``drift``
    also flags fields and types found only in the raw table.
    """
    exports = Exports(spark, data_dir)
    transaction_lines = exports.table("transaction_lines")
    drift_by_dataset = {
        USERS.name: compare_schemas(
            exports.user_documents(), "doc", exports.payloads(USERS)
        ),
        TRANSACTIONS.name: compare_schemas(
            transaction_lines, "body", exports.payloads(TRANSACTIONS)
        ),
    }
    return union_with_label("dataset", drift_by_dataset)


def flatten_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten user documents to one row per leaf value so that unmodelled fields can be queried.

    Paths are JSON Pointers, and wrappers such as ``$oid`` are treated as ordinary objects.
    """
    users = read_fields(
        Exports(spark, data_dir).payloads(USERS),
        [Field("user_id", "string", USERS.key)],
        "data",
    )
    return flatten(users, "user_id", "data")

"""Flatten arbitrarily nested documents into one row per leaf."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmark.functions.columns import quoted
from floodmark.functions.json_text import (
    NUMBER_MARKER,
    mark_numbers_sql,
    to_plain_decimal,
)
from floodmark.functions.json_values import json_type
from floodmark.storage.scratch import materialize

# The first pass fully flattens most documents. Later passes process only the remaining nested nodes.
FIRST_PASS_LEVELS = 4
LATER_PASS_LEVELS = 16


def flatten(documents_df: DataFrame, key_col: str, json_col: str) -> DataFrame:
    """Return one row per leaf in ``json_col``, with ``key_col``, ``leaf_path``, ``json_type`` and ``leaf_value``.

    A leaf is a scalar, a JSON null, or an empty array or object; its path is a JSON Pointer.
    Numbers are extracted from the source text to preserve their full precision.
    """
    document = F.parse_json(F.expr(mark_numbers_sql(quoted(json_col))))
    nodes_df = documents_df.select(
        key_col, F.lit("").alias("leaf_path"), document.alias("node")
    )
    levels, leaf_dfs = FIRST_PASS_LEVELS, []
    while True:
        for _ in range(levels):
            nodes_df = _descend(nodes_df, key_col)
        result = materialize(
            _describe_nodes(nodes_df, key_col), "leaves", unfinished=F.count("node")
        )
        leaf_dfs.append(
            result.rows.where(~F.col("is_branch")).drop("is_branch", "node")
        )
        if not result.measures["unfinished"]:
            return reduce(DataFrame.union, leaf_dfs)
        branches_df = result.rows.where("is_branch")
        nodes_df = branches_df.select(
            key_col, "leaf_path", F.parse_json("node").alias("node")
        )
        levels = LATER_PASS_LEVELS


def _descend(nodes_df: DataFrame, key_col: str) -> DataFrame:
    """Explode each non-empty object or array into its children, leaving leaf nodes unchanged."""
    children_df = nodes_df.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    escaped_key = F.replace(
        F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    path_segment = F.coalesce(escaped_key, F.col("pos").cast("string"))
    return nodes_df.lateralJoin(children_df).select(
        key_col,
        F.concat_ws("/", "leaf_path", path_segment).alias("leaf_path"),
        F.coalesce("value", "node").alias("node"),
    )


def _describe_nodes(nodes_df: DataFrame, key_col: str) -> DataFrame:
    node_type = F.col("json_type")
    text = F.col("node").cast("string")
    leaf_value = F.when(
        node_type == "number", to_plain_decimal(F.replace(text, F.lit(NUMBER_MARKER)))
    )
    is_branch = node_type.isin("object", "array") & ~text.isin("{}", "[]")
    inferred_type = F.when(text.startswith(NUMBER_MARKER), "number").otherwise(
        json_type(F.col("node"))
    )
    return nodes_df.withColumn("json_type", inferred_type).select(
        key_col,
        "leaf_path",
        "json_type",
        leaf_value.when(node_type.isin("string", "boolean"), text).alias("leaf_value"),
        is_branch.alias("is_branch"),
        F.when(is_branch, text).alias("node"),
    )

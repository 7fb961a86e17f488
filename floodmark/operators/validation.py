"""Validate JSON lines against a list of fields without failing the job on malformed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions.columns import computed_once, quoted
from floodmark.functions.json_values import parse_decimal_field, parse_json_objects
from floodmark.functions.payloads import Field, read_fields
from floodmark.functions.times import instant


def validate_lines(
    lines: DataFrame, json_col: str, fields: Sequence[Field], key: str
) -> DataFrame:
    """Parse ``json_col`` into typed columns and add the first validation failure as ``reason``.

    The reason is ``broken``, ``no_key``, ``bad_<field>`` in the order of ``fields``, or null for a
    valid line. Missing or null values never produce ``bad_<field>``. Supported field types are
    string, decimal and timestamp.
    """
    parsed = parse_json_objects(lines, json_col)
    valid_json = F.when(F.col("document").isNotNull(), F.col(json_col))
    text_fields = [
        Field(_text_column_name(field.name), "string", field.source) for field in fields
    ]
    extracted = read_fields(
        parsed.withColumn("_object", valid_json),
        text_fields,
        *map(quoted, parsed.columns),
        column="_object",
    )
    typed_cols = {field.name: _parse_field(field, F.col(json_col)) for field in fields}

    reason = F.when(F.col("document").isNull(), "broken").when(
        F.col(key).isNull(), "no_key"
    )
    for field in fields:
        parse_failed = (
            F.col(_text_column_name(field.name)).isNotNull()
            & F.col(field.name).isNull()
        )
        reason = reason.when(parse_failed, f"bad_{field.name}")
    return computed_once(extracted, **typed_cols).select(
        *lines.columns, *typed_cols, reason.alias("reason")
    )


def _text_column_name(name: str) -> str:
    return f"_text_{name}"


def _parse_field(field: Field, raw_json: Column) -> Column:
    if field.is_decimal:
        return parse_decimal_field(
            raw_json, F.col("document"), field.source, field.type
        )
    if field.type == "timestamp":
        return instant(F.col(_text_column_name(field.name)))
    if field.type == "string":
        return F.col(_text_column_name(field.name))
    raise ValueError(f"Cannot validate {field.name} as {field.type}")

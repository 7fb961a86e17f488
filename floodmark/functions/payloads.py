"""Serialize typed rows to JSON payloads and parse payloads back into typed columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from floodmark.functions.columns import sql_string_literal, quoted
from floodmark.functions.json_text import field_text_sql
from floodmark.functions.times import (
    INSTANT_FORMAT,
    ISO_DATE,
    ISO_TIME,
    WALL_CLOCK_FORMAT,
    format_iso_timestamp,
)

# By default Spark omits null fields and truncates nested timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": INSTANT_FORMAT,
    "timestampNTZFormat": WALL_CLOCK_FORMAT,
}


@dataclass(frozen=True)
class Field:
    """Mapping from a top-level payload field to a typed column."""

    name: str
    type: str
    stored_as: str | None = None

    @property
    def source(self) -> str:
        return self.stored_as or self.name

    @property
    def is_decimal(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def is_temporal(self) -> bool:
        return self.type in ("date", "timestamp", "timestamp_ntz")


def build_schema_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{quoted(field.name)} {field.type}" for field in fields)


def to_json_payload(
    columns: Iterable[StructField], struct_col: Column | None = None
) -> Column:
    """Serialize columns or struct fields to a JSON object, preserving nulls, precision and microseconds."""

    def prepare_column(column: StructField) -> Column:
        value = (
            F.col(quoted(column.name))
            if struct_col is None
            else struct_col[column.name]
        )
        if isinstance(column.dataType, (TimestampType, TimestampNTZType)):
            value = format_iso_timestamp(
                value, zoned=isinstance(column.dataType, TimestampType)
            )
        return value.alias(column.name)

    return F.to_json(F.struct(*map(prepare_column, columns)), _LOSSLESS_JSON_OPTIONS)


def read_fields(
    df: DataFrame,
    fields: Sequence[Field],
    *extra_cols: Column | str,
    column: str = "data",
) -> DataFrame:
    """Parse the payloads in ``column`` once and select the typed ``fields``, followed by ``extra_cols``.

    Field names are case-sensitive. Missing fields and JSON nulls become null. String columns hold the
    unquoted string, or compact JSON with numbers kept verbatim for any other value. ``timestamp``
    applies a UTC offset and ``timestamp_ntz`` drops it. Decimals round half away from zero. The job
    fails on an invalid cast, an overflow, or a date or timestamp that is not ISO-8601.
    """
    parse_expr, field_exprs = _build_parse_sql(fields, quoted(column))
    return df.selectExpr("*", parse_expr).select(*map(F.expr, field_exprs), *extra_cols)


def read_fields_sql(table: str, fields: Sequence[Field]) -> str:
    """Build the SQL equivalent of ``read_fields`` for use in a view definition."""
    parse_expr, field_exprs = _build_parse_sql(fields, "data")
    return (
        f"SELECT {', '.join(field_exprs)} FROM (SELECT data, {parse_expr} FROM {table})"
    )


def _build_parse_sql(fields: Sequence[Field], payload: str) -> tuple[str, list[str]]:
    """Build the parse expression and per-field expressions. A generator stops filters from repeating the parse."""
    schema = ", ".join(
        f"{quoted(field.source)} {'string' if field.is_temporal else field.type}"
        for field in fields
    )
    parse_expr = f"explode(array(from_json({payload}, {sql_string_literal(schema)}, map('mode', 'FAILFAST')))) AS _parsed"
    return parse_expr, [
        f"{_typed_field_sql(field, payload)} AS {quoted(field.name)}"
        for field in fields
    ]


def _typed_field_sql(field: Field, payload: str) -> str:
    value = f"_parsed.{quoted(field.source)}"
    if field.type == "string":
        return field_text_sql(payload, quoted(field.source), value)
    if field.is_temporal:
        # A cast alone would accept a bare year. Time zone parsing is its slowest step, so strip the UTC offset.
        is_iso = f"{value} RLIKE {sql_string_literal(ISO_DATE if field.type == 'date' else ISO_TIME)}"
        return f"CAST(if({is_iso}, replace({value}, '+00:00', ''), 'not ISO-8601: ' || {value}) AS {field.type})"
    if not field.is_decimal:
        return value
    # The JSON reader would parse the string "12,50" as 1250; a variant cast rejects it.
    comma_pattern = rf'"\Q{field.source}\E"\s*:\s*"[^",]*,'
    path = f'$["{field.source}"]'
    strict_cast = f"variant_get(parse_json({payload}), {sql_string_literal(path)}, '{field.type}')"
    return f"if({payload} RLIKE {sql_string_literal(comma_pattern)}, {strict_cast}, {value})"


def field_count() -> Column:
    """Count the top-level fields of the payload in ``data``, including null fields."""
    return F.size(F.json_object_keys("data")).alias("field_count")

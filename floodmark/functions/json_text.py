"""String-level operations on valid JSON, for cases where parsing would round numbers or reorder fields."""

import json
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions.columns import let, sql_string_literal, coalesce_zero

# Prefix for numbers encoded as strings during parsing. It is random to avoid collisions with real strings.
NUMBER_MARKER = uuid4().hex

# Numbers with larger exponents are not expanded, since the zero padding could exhaust a task's memory.
MAX_EXPONENT = 100_000

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_UP_TO_DELIMITER = rf'(?:{_STRING}|[^"{{}}\[\],]++)*+[{{}}\[\],]'
_NUMBER_PARTS = r"^(-?)(\d+)\.?(\d*)[eE]?(.*)"

# Matches parsed values in which Spark's JSON parser may have altered a number.
_MAYBE_ALTERED = r'^(?:[\[{]|(?:-0|-?\d+\.[\dE-]+|"?-?Infinity"?)\z)'


def mark_numbers_sql(json_expr: str) -> str:
    """Build SQL that rewrites each JSON number as a string prefixed with ``NUMBER_MARKER``."""
    replacement = f'$1"{NUMBER_MARKER}$2"'
    return f"regexp_replace({json_expr}, {sql_string_literal(_UP_TO_NUMBER)}, {sql_string_literal(replacement)})"


def field_text_sql(json_expr: str, name: str, parsed: str) -> str:
    """Build SQL that extracts a field as an unquoted string, or as compact JSON with numbers kept verbatim.

    ``parsed`` is the field as parsed by Spark. It is used directly, except for the few values that
    may contain an altered number. ``name`` must be a quoted identifier.
    """
    marked = f"from_json({mark_numbers_sql(json_expr)}, {sql_string_literal(f'{name} string')}).{name}"
    pattern = sql_string_literal(f'"?{NUMBER_MARKER}([^"]+)"?')
    return f"if({parsed} RLIKE {sql_string_literal(_MAYBE_ALTERED)}, regexp_replace({marked}, {pattern}, '$1'), {parsed})"


def to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, preserving nulls."""
    return F.when(
        text.isNotNull(), F.regexp_extract(F.to_json(F.array(text)), r"(?s)\[(.*)\]", 1)
    )


def to_plain_decimal(number: Column) -> Column:
    """Format a JSON number in plain decimal notation at full precision, without trailing fractional zeros."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PARTS, group) for group in range(1, 5)
    )
    shift = coalesce_zero(exponent.try_cast("double"))

    def format_decimal(point_pos: Column) -> Column:
        digits = F.concat(integer_part, fraction)
        padded = F.concat(
            F.repeat(F.lit("0"), 1 - point_pos),
            digits,
            F.repeat(F.lit("0"), point_pos - F.length(digits)),
        )
        with_point = F.overlay(
            padded, F.lit("."), F.greatest(point_pos, F.lit(1)) + 1, 0
        )
        return F.concat(
            sign,
            F.rtrim(
                F.rtrim(F.regexp_replace(with_point, r"^0+(?=\d)", ""), F.lit("0")),
                F.lit("."),
            ),
        )

    formatted = F.regexp_replace(
        let(F.length(integer_part) + shift.cast("int"), format_decimal), "^-0$", "0"
    )
    return F.when(F.abs(shift) <= MAX_EXPONENT, formatted).otherwise(number)


def set_json_field(text: Column, name: str, value: Column) -> Column:
    """Set a top-level field of a JSON object to the JSON ``value``, leaving all other text unchanged.

    A missing field is appended. If ``value`` is null, the object is returned as is.
    """
    key_pattern = "".join(rf"(?:\Q{char}\E|\\u(?i:{ord(char):04x}))" for char in name)

    def scan_segment(state: Column, segment: Column) -> Column:
        """Consume a segment ending in a bracket or comma, tracking the field value's start and end offsets."""
        delimiter = F.right(segment, F.lit(1))
        next_pos = state.at + F.length(segment)
        is_top_level = state.depth == 1
        prefix_length = F.length(
            F.regexp_substr(segment, F.lit(rf'^\s*"{key_pattern}"\s*:\s*'))
        )
        start = F.coalesce(state.start, F.when(is_top_level, state.at + prefix_length))
        end = F.coalesce(
            state.end,
            F.when(
                is_top_level & delimiter.isin(",", "}") & start.isNotNull(),
                next_pos - 1,
            ),
        )
        depth = state.depth + F.when(delimiter == ",", 0).when(
            delimiter.isin("{", "["), 1
        ).otherwise(-1)
        return F.struct(
            next_pos.alias("at"),
            depth.alias("depth"),
            start.alias("start"),
            end.alias("end"),
        )

    def upsert_field(source: Column) -> Column:
        def rewrite(state: Column) -> Column:
            comma = F.when(source.rlike(r"^\s*\{\s*\}"), "").otherwise(",")
            appended = F.overlay(
                source,
                F.concat(comma, F.lit(f"{json.dumps(name)}:"), value),
                state.at,
                0,
            )
            return F.coalesce(
                F.overlay(source, value, state.start + 1, state.end - state.start),
                appended,
            )

        initial_state = F.expr(
            "named_struct('at', 0, 'depth', 0, 'start', int(null), 'end', int(null))"
        )
        return F.aggregate(
            F.regexp_extract_all(source, F.lit(_UP_TO_DELIMITER), 0),
            initial_state,
            scan_segment,
            rewrite,
        )

    return let(
        text,
        lambda source: F.when(value.isNull(), source).otherwise(upsert_field(source)),
    )

"""Strict parsing and inspection of unvalidated JSON using the variant type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmark.functions.columns import computed_once, quoted

# Maps variant type name prefixes to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "OB": "object",
    "AR": "array",
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
}

_OBJECT_START = r"^\s*\{"
_JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def parse_json_objects(
    df: DataFrame, input_col: str, output_col: str = "document"
) -> DataFrame:
    """Parse each line into a variant, or null unless it is exactly one JSON object with no duplicate keys.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array with its own hash as a sentinel, which any trailing content would displace.
    """
    line = F.col(input_col)
    wrapped = F.col("_wrapped")
    sentinel = F.xxhash64(line).cast("string")
    array_json = F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]'))
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == sentinel
    is_object = line.rlike(_OBJECT_START)
    return (
        computed_once(df, _wrapped=F.try_parse_json(array_json))
        .transform(
            computed_once,
            **{
                output_col: F.when(
                    is_single_value & is_object,
                    F.variant_get(wrapped, "$[0]", "variant"),
                )
            },
        )
        .drop("_wrapped")
    )


def get_json_field(value: Column, name: str) -> Column:
    """Extract a field by case-sensitive name. A missing field is SQL null; JSON null stays a variant value."""
    return F.variant_get(value, f'$["{name}"]', "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type (object, array, string, boolean, null or number), or SQL null if missing."""
    type_map = F.create_map(
        *(F.lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    type_name = F.try_element_at(type_map, F.schema_of_variant(value).substr(1, 2))
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def get_string_value(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_integer_text(value: Column) -> Column:
    """Return a JSON integer as a string, or null for any other type."""
    # Integers beyond 64 bits are parsed as decimals of 19 digits or more.
    is_integer = F.schema_of_variant(value).rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))")
    return F.when(is_integer, value.cast("string"))


def parse_decimal_field(
    raw_json: Column, document: Column, name: str, decimal_type: str
) -> Column:
    """Parse a field holding a quoted or unquoted JSON number as a decimal, rounding half away from zero.

    Returns null for any other value and on overflow. Variants store numbers in scientific notation
    as doubles, so those are reparsed from ``raw_json`` to preserve precision. Extreme exponents are
    resolved by magnitude instead, because expanding them would stall the task.
    """
    value = get_json_field(document, name)
    text = value.cast("string")
    is_plain_decimal = (F.schema_of_variant(value) != "DOUBLE") & ~F.lower(
        text
    ).contains("e")
    magnitude = F.abs(text.try_cast("double"))
    number = (
        F.when(is_plain_decimal, text.try_cast(decimal_type))
        .when(magnitude < 1e-39, F.lit(0).cast(decimal_type))
        .when(
            magnitude < 1e39,
            F.from_json(raw_json, f"{quoted(name)} {decimal_type}")[name],
        )
    )
    return F.when(text.rlike(_JSON_NUMBER), number)

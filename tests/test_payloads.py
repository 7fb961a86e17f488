"""Tests for JSON serialization, parsing and type conversion. All malformed values are synthetic test data."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodmark.datasets import USERS
from floodmark.functions.json_values import parse_json_objects
from floodmark.functions.payloads import Field, to_json_payload, read_fields
from floodmark.functions.times import instant, format_iso_timestamp
from floodmark.operators.documents import inspect_documents, normalize_document
from floodmark.operators.flatten import flatten
from floodmark.operators.validation import validate_lines
from tests.support import at, data_dir, frame, query, records, tuples


def parse_json_value(spark, json_value, data_type):
    payloads_df = frame(spark, "data string", [f'{{"v": {json_value}}}'])
    return records(read_fields(payloads_df, [Field("v", data_type)]))[0]["v"]


@pytest.mark.parametrize(
    "json_value, kind, expected",
    [
        ("1.005", "decimal(18,2)", Decimal("1.01")),
        ('"-1.005"', "decimal(18,2)", Decimal("-1.01")),
        ("1.00499999999999999999", "decimal(18,2)", Decimal("1.00")),
        ("1.0000005", "decimal(18,6)", Decimal("1.000001")),
        ("99999999999999.9999", "decimal(18,4)", Decimal("99999999999999.9999")),
        ('5, "other": {"v": "1,5"}', "decimal(18,2)", Decimal(5)),
        (
            '"2025-01-01T10:00:00.000001+01:00"',
            "timestamp",
            at("2025-01-01T09:00:00.000001"),
        ),
        ('"2025-01-01T10:00:00+01:00"', "timestamp_ntz", datetime(2025, 1, 1, 10)),
        ('"2024-02-29"', "date", date(2024, 2, 29)),
        ('{"z": [1, true], "a": " é"}', "string", '{"z":[1,true],"a":" é"}'),
        ('""', "string", ""),
        ('"null"', "string", "null"),
        ('null, "V": "other case"', "string", None),
    ],
)
def test_read_fields_casts_to_declared_type(spark, json_value, kind, expected):
    assert parse_json_value(spark, json_value, kind) == expected


@pytest.mark.parametrize(
    "json_value, kind",
    [
        ('"x"', "decimal(18,2)"),
        ('"12,50"', "decimal(18,2)"),
        ("10000000000000000", "decimal(18,2)"),
        ('"2025-02-30"', "date"),
        ('"soon"', "timestamp_ntz"),
        ("2025", "timestamp_ntz"),
        ('"2025-03-04"', "timestamp"),
        ('"2025-03-04 junk"', "date"),
    ],
)
def test_read_fields_raises_on_invalid_cast(spark, json_value, kind):
    payloads_df = frame(spark, "data string", [f'{{"v": {json_value}}}'])
    with pytest.raises(Exception, match="MALFORMED_RECORD|CAST"):
        read_fields(payloads_df, [Field("v", kind)]).collect()


ROWS = st.tuples(
    st.none() | st.text(),
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(allow_nan=False),
    st.none() | st.decimals(-(10**10) + 1, 10**10 - 1, places=8),
    st.none() | st.dates(),
    st.none() | st.datetimes(timezones=st.just(UTC)),
    st.none() | st.datetimes(),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=20, max_size=40))
def test_json_payload_round_trip_is_lossless(spark, rows):
    schema = "`a.b` string, n bigint, x double, d decimal(18,8), day date, t timestamp, w timestamp_ntz"
    source_df = frame(spark, schema, *rows)
    payloads_df = source_df.select(to_json_payload(source_df.schema).alias("data"))
    parsed_df = read_fields(
        payloads_df, [Field(name, data_type) for name, data_type in source_df.dtypes]
    )
    assert [tuple(row.values()) for row in records(parsed_df)] == rows


def test_iso_timestamp_has_zero_or_six_fractional_digits(spark):
    df = frame(
        spark, "t timestamp", [at("2025-03-04T05:06:07")], [at("2025-03-04T05:06:07.5")]
    )
    assert tuples(
        df,
        format_iso_timestamp(F.col("t")),
        format_iso_timestamp(F.col("t"), zoned=False),
    ) == [
        ("2025-03-04T05:06:07+00:00", "2025-03-04T05:06:07"),
        ("2025-03-04T05:06:07.500000+00:00", "2025-03-04T05:06:07.500000"),
    ]


def test_instant_parses_only_complete_iso_timestamps(spark):
    expected = {
        "2025-06-20T10:00:00": at("2025-06-20T10:00:00"),
        "2025-06-20T10:00:00.123456789Z": at("2025-06-20T10:00:00.123456"),
        "2025-06-20T10:00:00-00:30": at("2025-06-20T10:30:00"),
        **dict.fromkeys(
            ["2025-06-20", "2025-06-20 10:00:00", "2025-06-20T10:00:00+0100", ""]
        ),
        **dict.fromkeys(
            ["2025-02-30T10:00:00", "2025-06-20T10:00:60", "2025-06-20T10:00:00\n"]
        ),
    }
    df = frame(spark, "text string", *([text] for text in expected))
    assert dict(tuples(df, "text", instant(F.col("text")))) == expected


def test_line_must_contain_exactly_one_json_object(spark):
    # The malformed lines are synthetic test data.
    valid = ["{}", ' {"a": 1}\r', '{"a": "]", "A": {"a": 1}}']
    invalid = [
        None,
        "",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 1, "a": 1}',
    ]
    parsed_df = parse_json_objects(
        frame(spark, "line string", *([line] for line in valid + invalid)), "line"
    )
    assert tuples(parsed_df.where("document is not null"), "line") == sorted(
        (line,) for line in valid
    )


def test_normalize_document_unwraps_only_id_and_timestamp(spark):
    timestamp = "2025-06-20T10:00:00.5+01:00"
    other_fields = {
        "born": {"$date": timestamp},
        "devices": [{"id": {"$oid": "b"}, "n": 2**70}],
        "x": None,
    }
    document = {
        "_id": {"$oid": "a"},
        "last_updated_at": {"$date": timestamp},
        **other_fields,
    }
    lines_df = frame(
        spark, "doc string", [json.dumps(document)], [f'{{"_id": {2**70}}}']
    )
    payloads = records(
        inspect_documents(lines_df, USERS).select(
            normalize_document(USERS).alias("data")
        )
    )
    assert [json.loads(row["data"]) for row in payloads] == [
        {"_id": "a", "last_updated_at": timestamp, **other_fields},
        {"_id": str(2**70)},
    ]


def test_validation_parses_decimals_without_precision_loss(spark):
    expected = {
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9.99999999999999999e15": Decimal("9999999999999999.99"),
        "1.00499999999999999999e0": Decimal("1.00"),
        '"-1.2345E2"': Decimal("-123.45"),
        "1e-99999999": Decimal(0),
        **dict.fromkeys(
            ["9999999999999999.995", "1e16", "1e99999999", '"1e99999999"', "[1]"]
        ),
        **dict.fromkeys(['"12,50"', '"NaN"', '"Infinity"', '"1d"', '""', "true"]),
    }
    lines_df = frame(
        spark,
        "n string, line string",
        *([n, f'{{"k": 1, "v": {n}}}'] for n in expected),
    )
    validated_df = validate_lines(
        lines_df, "line", [Field("k", "string"), Field("v", "decimal(18,2)")], "k"
    )
    assert {row["n"]: (row["v"], row["reason"]) for row in records(validated_df)} == {
        text: (value, "bad_v" if value is None else None)
        for text, value in expected.items()
    }


def test_flatten_handles_deep_nesting_and_normalizes_numbers(spark):
    nested_json = "[" * 30 + '{"a/~b": {}}' + "]" * 30
    payload = f'{{"deep": {nested_json}, "n": [1.50, 100.0, 1e21, -1.5e-7, 0.0], "": false, "s": "[1]"}}'
    documents_df = frame(spark, "id int, data string", [1, payload])
    flattened_df = flatten(documents_df, "id", "data").drop("id")
    assert tuples(flattened_df) == [
        ("/", "boolean", "false"),
        ("/deep" + "/0" * 30 + "/a~1~0b", "object", None),
        ("/n/0", "number", "1.5"),
        ("/n/1", "number", "100"),
        ("/n/2", "number", "1" + "0" * 21),
        ("/n/3", "number", "-0.00000015"),
        ("/n/4", "number", "0"),
        ("/s", "string", "[1]"),
    ]

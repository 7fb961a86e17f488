"""Check that jobs that set a JSON field or read one as text preserve all other values, digit for digit."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodmark.datasets import TRANSACTIONS, USERS
from floodmark.functions.json_text import (
    to_json_string,
    to_plain_decimal,
    set_json_field,
)
from floodmark.functions.payloads import Field, read_fields
from floodmark.plans.history.versions import user_history
from floodmark.plans.loading.loads import load_user_documents
from floodmark.plans.loading.merges import merge_user_batch
from floodmark.plans.loading.repairs import (
    backfill_document_stamps,
    propagate_hard_deletes,
)
from floodmark.plans.quality.structure import flatten_user_documents
from floodmark.streaming.raw_tables import stream_load_user_documents
from tests.support import at, frame, tuples, write_exports

TEXTS = [
    "1.0",
    "12345678.5",
    "1.2345678901234567891e5",
    "1e400",
    '{"z":[1.50,-0],"_id":"1.0","a":2}',
]
FIELDS = ", ".join(
    map(
        '"{}": {}'.format,
        ["Uid", "firstName", "lastName", "occupation", "state"],
        TEXTS,
    )
)
DOCUMENT = f'{{{FIELDS}, "_id": {{"$oid": "a"}}, "last_updated_at": {{"$date": "2025-06-01T00:00:00Z"}}}}'
PAYLOAD = f'{{{FIELDS}, "_id": "a", "last_updated_at": "2025-06-01T00:00:00Z"}}'
WRITE = {"change_id": 1, "committed_at": at("2025-07-02T00:00:00"), "doc": DOCUMENT}
RUN_TIME = '"2025-07-01T00:00:00+00:00"'


@pytest.fixture
def export(tmp_path_factory, spark):
    return lambda **tables: write_exports(tmp_path_factory.mktemp("export"), **tables)


@pytest.mark.parametrize(
    "job", [load_user_documents, merge_user_batch, stream_load_user_documents]
)
def test_stored_document_differs_only_in_id_and_timestamp(
    spark, export, warehouse, job
):
    export_dir = export(
        user_documents=[{"line_id": 1, "doc": DOCUMENT}], user_changes=[WRITE]
    )
    assert [row[:6] for row in tuples(job(spark, export_dir, warehouse.path))] == [
        ("a", *TEXTS)
    ]
    assert tuples(warehouse.payloads(USERS)) == [(PAYLOAD,)]


def test_redelivered_document_does_not_create_new_version(spark, export):
    history_df = user_history(
        spark, export(staging_users=[{"data": PAYLOAD}], user_changes=[WRITE])
    )
    assert [row[:7] for row in tuples(history_df)] == [("a", 1, *TEXTS)]


def test_backfill_only_adds_timestamp(spark, export, warehouse):
    export_dir = export(
        user_documents=[{"line_id": 1, "doc": f'{{"_id": 7, {FIELDS}}}'}]
    )
    backfill_document_stamps(spark, export_dir, warehouse.path)
    expected = f'{{"_id": 7, {FIELDS},"last_updated_at":{RUN_TIME}}}'
    assert tuples(warehouse.table("stamped_user_documents").read(), "doc") == [
        (expected,)
    ]


def test_delete_propagation_only_sets_deleted_at(spark, export, warehouse):
    payload = f'{{"txn_id": "t", "deleted_at": null, "amount": 1.23456789012345678E13, {FIELDS}}}'
    propagate_hard_deletes(
        spark, export(staging_savings_transaction=[{"data": payload}]), warehouse.path
    )
    assert tuples(warehouse.payloads(TRANSACTIONS)) == [
        (payload.replace("null", RUN_TIME),)
    ]


def test_flattening_preserves_numeric_precision(spark, export):
    leaves_df = flatten_user_documents(
        spark, export(staging_users=[{"data": PAYLOAD}])
    ).where("json_type = 'number'")
    assert dict(tuples(leaves_df, "leaf_path", "leaf_value")) == {
        "/Uid": "1",
        "/firstName": "12345678.5",
        "/lastName": "123456.78901234567891",
        "/occupation": "1" + "0" * 400,
        "/state/z/0": "1.5",
        "/state/z/1": "0",
        "/state/a": "2",
    }


def test_strings_resembling_other_types_are_unchanged(spark):
    texts = ["1.50", "-0", '{"a": 1.50}', "[", "Infinity", '"Infinity"']
    payloads_df = frame(
        spark, "data string", *([json.dumps({"n": 1.5, "v": text})] for text in texts)
    )
    assert tuples(read_fields(payloads_df, [Field("v", "string")])) == sorted(
        (text,) for text in texts
    )


def test_set_json_field_only_sets_matching_top_level_key(spark):
    expected = {
        " { } ": ' { "k":X} ',
        '{"k":1}': '{"k":X}',
        '{"a": {"k": 1}, "K": [{"k": 2}]}': '{"a": {"k": 1}, "K": [{"k": 2}],"k":X}',
        '{"😀": "\\"k\\": 1, }\\\\", "k" : [1, {"k": "]"}], "z": 1}': '{"😀": "\\"k\\": 1, }\\\\", "k" : X, "z": 1}',
        '{"a": "k",\n"\\u006B":\t{"b": {}}}': '{"a": "k",\n"\\u006B":\tX}',
        '{"a": "'
        + "x\\n" * 50_000
        + '", "k": 0}': '{"a": "'
        + "x\\n" * 50_000
        + '", "k": X}',
    }
    value = 'a "$1" \\ ]'
    json_df = frame(spark, "text string", *([text] for text in expected))
    assert dict(
        tuples(
            json_df,
            "text",
            set_json_field(F.col("text"), "k", to_json_string(F.lit(value))),
        )
    ) == {
        text: template.replace("X", json.dumps(value))
        for text, template in expected.items()
    }


NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,25})(\.[0-9]{1,25})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBERS, min_size=40, max_size=60))
def test_to_plain_decimal_matches_python_decimal(spark, numbers):
    def format_plain_decimal(number):
        text = format(Decimal(number) or Decimal(0), "f")
        return text.rstrip("0").rstrip(".") if "." in text else text

    expected = {number: format_plain_decimal(number) for number in numbers} | {
        "1e99999999999": "1e99999999999"
    }
    numbers_df = frame(spark, "number string", *([number] for number in expected))
    assert (
        dict(tuples(numbers_df, "number", to_plain_decimal(F.col("number"))))
        == expected
    )

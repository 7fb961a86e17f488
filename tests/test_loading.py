"""Tests for loads, merges and repairs on small sources. Malformed lines are synthetic test data."""

import json
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from floodmark.datasets import TRANSACTIONS, USERS, Dataset
from floodmark.functions.times import EPOCH
from floodmark.operators.batches import serialize_batch, build_row_batch
from floodmark.operators.incremental import (
    LoadOptions,
    load_documents,
    load_table,
    merge_rows,
)
from floodmark.plans.loading.files import ingest, quarantine_transaction_lines
from floodmark.plans.loading.loads import load_all_sources, read_with_source_schema
from floodmark.plans.loading.repairs import (
    mark_removed,
    repair_missed_changes,
    fill_missing_timestamps,
)
from floodmark.sources.exports import Exports
from floodmark.sources.json_lines import read_json_lines
from floodmark.storage.warehouse import Warehouse, compute_extent
from tests.support import at, get_file_mtimes, frame, records, tuples

SAMPLE_DATASET = Dataset("things", key="id", stamp="at")
SCHEMA = "id bigint, at timestamp, note string"
NOON = at("2025-01-01T12:00:00.123456")
TICK = timedelta(microseconds=1)


@pytest.fixture
def raw(warehouse):
    return warehouse.raw(SAMPLE_DATASET)


def payloads(raw):
    return {
        row["record_key"]: json.loads(row["data"]) for row in records(raw.records())
    }


def notes(raw):
    return {key: payload["note"] for key, payload in payloads(raw).items()}


def make_user_export(spark, *documents):
    lines = [doc if isinstance(doc, str) else json.dumps(doc) for doc in documents]
    return frame(spark, "user_documents", *enumerate(lines))


def test_loads_only_rows_strictly_after_watermark(spark, raw):
    first = load_table(
        raw, frame(spark, SCHEMA, (1, NOON, "a"), (2, None, "b"), (3, EPOCH, "c"))
    )
    second = load_table(
        raw, frame(spark, SCHEMA, (4, NOON, "d"), (5, NOON + TICK, "e"))
    )
    assert (first.before.watermark, second.before.watermark) == (EPOCH, NOON)
    assert notes(raw) == {"1": "a", "5": "e"}
    assert raw.payloads().columns == ["data"]


def test_lookback_loads_late_rows_and_until_defers_future_rows(spark, raw):
    load_table(raw, frame(spark, SCHEMA, (1, NOON, "a")))
    rows = [
        (1, NOON, "a"),
        (2, NOON - TICK, "late"),
        (3, NOON + timedelta(days=1), "ahead"),
    ]
    options = LoadOptions(lookback=timedelta(hours=1), until=NOON + TICK)
    report = load_table(raw, frame(spark, SCHEMA, *rows), options)
    assert (report.inserted, report.updated, report.after.watermark) == (1, 1, NOON)
    assert notes(raw) == {"1": "a", "2": "late"}


def test_load_keeps_latest_version_and_rejects_null_keys(spark, raw):
    rows = [(1, NOON + TICK, "new"), (1, NOON, "old"), (None, NOON, "keyless")]
    assert load_table(raw, frame(spark, SCHEMA, *rows)).merged == 1
    assert notes(raw) == {"1": "new"}
    assert tuples(raw.rejects.read(), "problem") == [("no_key",)]


@pytest.mark.parametrize("keyless", [0, 10])
def test_load_reads_each_source_row_once(spark, raw, tmp_path, keyless):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(100).select(
        F.when(F.col("id") >= keyless, F.col("id")).alias("id"), F.lit(NOON).alias("at")
    )
    source_df = df.mapInArrow(count_rows, df.schema)
    assert (
        load_table(raw, source_df).merged,
        rows_read.value,
        raw.rejects.exists(),
    ) == (100 - keyless, 100, keyless > 0)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        load_table(raw, source_df).merged,
        rows_read.value,
        get_file_mtimes(tmp_path),
    ) == (0, 200, mtimes_before)


def test_watermark_compares_timestamps_not_strings(spark, raw):
    timestamps = ["2025-01-01T10:00:00+01:00", "2025-01-01T09:30:00+00:00"]
    input_rows = [
        [json.dumps({"id": str(n), "at": timestamp})]
        for n, timestamp in enumerate(timestamps)
    ]
    raw.import_if_missing(frame(spark, "data string", *input_rows))
    raw.import_if_missing(frame(spark, "data string"))
    assert (raw.extent().row_count, raw.extent().watermark) == (
        2,
        at("2025-01-01T09:30:00"),
    )


def test_merge_without_version_check_can_lower_watermark(spark, raw):
    load_table(raw, frame(spark, SCHEMA, (1, NOON + TICK, "new"), (2, NOON, "other")))
    merge_rows(
        raw, frame(spark, f"change_id bigint, {SCHEMA}", (7, 1, None, "unstamped"))
    )
    assert payloads(raw)["1"] == {"id": 1, "at": None, "note": "unstamped"}
    assert (
        raw.extent() == compute_extent(raw.records()) and raw.extent().watermark == NOON
    )


@pytest.mark.parametrize(
    "kind, stamp", [("date", date(2025, 1, 2)), ("string", "2025-01-02T01:00:00+01:00")]
)
def test_loads_arbitrary_schema_given_key_and_timestamp_columns(
    spark, warehouse, kind, stamp
):
    schema = f"`my id` bigint, `changed.on` {kind}, tags array<int>, ok boolean"
    source_df = frame(spark, schema, (2**63 - 1, stamp, [1, None], True))
    raw = warehouse.raw(Dataset("odd", key="my id", stamp="changed.on"))
    assert load_table(raw, source_df).after.watermark == at("2025-01-02T00:00:00")
    assert records(read_with_source_schema(raw, source_df)) == [
        {"record_id": str(2**63 - 1), **records(source_df)[0]}
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 5), min_size=6, max_size=20), st.integers(1, 5))
def test_incremental_loads_match_full_load(spark, keys, first_batch_size):
    versions = [(key, NOON + n * TICK, str(n)) for n, key in enumerate(keys)]
    raw = Warehouse(spark).raw(SAMPLE_DATASET)
    for snapshot in (versions[:first_batch_size], versions, versions):
        load_table(raw, frame(spark, SCHEMA, *snapshot))
    assert notes(raw) == {str(key): note for key, _, note in versions}
    assert raw.extent() == compute_extent(raw.records())


def test_upsert_replaces_entire_document(spark, warehouse):
    raw = warehouse.raw(USERS)
    new_doc = {"_id": "a", "last_updated_at": "2025-01-02T00:00:00"}
    old_doc = {"_id": "a", "last_updated_at": "2025-01-01T00:00:00", "state": "QA"}
    load_documents(raw, make_user_export(spark, old_doc), NOON)
    load_documents(raw, make_user_export(spark, {**new_doc, "tier": 1}, new_doc), NOON)
    assert payloads(raw) == {"a": new_doc}


def test_missing_document_timestamp_is_filled_once(spark, warehouse):
    raw = warehouse.raw(USERS)
    lines_df = make_user_export(
        spark, {"_id": "a"}, {"_id": "b", "last_updated_at": None}, "{", {"Uid": "c"}
    )
    assert load_documents(raw, lines_df, NOON).merged == 1
    assert load_documents(raw, lines_df, NOON + timedelta(days=1)).merged == 0
    assert payloads(raw) == {"a": {"_id": "a", "last_updated_at": NOON.isoformat()}}
    assert tuples(raw.rejects.read(), "position", "problem", "data") == [
        ("1", "no_stamp", '{"_id": "b", "last_updated_at": null}'),
        ("2", "broken", "{"),
        ("3", "no_key", '{"Uid": "c"}'),
    ]


def test_rerun_does_not_modify_files(spark, awkward_dir, tmp_path):
    load_all_sources(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    report_df = load_all_sources(
        spark, awkward_dir, str(tmp_path), at("2025-07-02T00:00:00")
    )
    assert tuples(report_df, "merged") == [(0,)] * 3
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failure_before_merge_leaves_table_unchanged(spark, raw):
    def reject_batch(dataset, batch):
        raise RuntimeError(f"{batch.count()} {dataset.name} refused")

    load_table(raw, frame(spark, SCHEMA, (1, NOON, "a")))
    with pytest.raises(RuntimeError, match="1 things refused"):
        load_table(
            raw,
            frame(spark, SCHEMA, (2, NOON + TICK, "b")),
            LoadOptions(before_merge=reject_batch),
        )
    load_table(raw, frame(spark, SCHEMA, (3, NOON + TICK, "c")))
    assert notes(raw) == {"1": "a", "3": "c"}


def test_task_retries_do_not_double_count_rows(spark, raw):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(0, 1000, 1, 4).withColumn("at", F.lit(NOON))
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert (
        raw.stage(serialize_batch(build_row_batch(flaky_df, SAMPLE_DATASET))).count
        == 1000
    )
    assert load_table(raw, flaky_df).after == compute_extent(raw.records())
    assert raw.extent().row_count == 1000


def test_repair_reconciles_all_but_deleted_and_pending_rows(
    spark, awkward_dir, warehouse
):
    assert records(repair_missed_changes(spark, awkward_dir, warehouse.path))
    assert not records(repair_missed_changes(spark, awkward_dir, warehouse.path))
    assert warehouse.watermark(TRANSACTIONS) <= Exports(spark, awkward_dir).watermark(
        TRANSACTIONS
    )


def test_timestamp_backfill_is_idempotent(spark):
    missing_ts_doc = {"_id": {"$oid": "a"}, "tags": [{}]}
    null_ts_doc = {"_id": 2, "last_updated_at": None}
    backfilled_df = fill_missing_timestamps(
        make_user_export(spark, missing_ts_doc, null_ts_doc), USERS, NOON
    ).select("line_id", "doc")
    assert [json.loads(doc) for _, doc in tuples(backfilled_df)] == [
        {**missing_ts_doc, "last_updated_at": NOON.isoformat()},
        null_ts_doc,
    ]
    assert tuples(
        fill_missing_timestamps(backfilled_df, USERS, NOON + TICK), "line_id", "doc"
    ) == tuples(backfilled_df)


def test_soft_delete_marks_rows_once_and_preserves_other_fields(spark, warehouse):
    raw = warehouse.raw(TRANSACTIONS)
    deleted_row = {
        "txn_id": "gone",
        "updated_at": "2025-01-01T01:00:00+01:00",
        "channel": {"n": 1.5},
    }
    raw.import_if_missing(
        frame(spark, "data string", [json.dumps(deleted_row)], ['{"txn_id": "kept"}'])
    )
    source_df = frame(spark, "savings_transaction", {"txn_id": "kept"})
    extent = raw.extent()
    assert tuples(mark_removed(raw, source_df, NOON), "deleted_at", "newly_marked") == [
        (NOON, True)
    ]
    rerun_df = mark_removed(raw, source_df, NOON + TICK)
    assert tuples(rerun_df, "deleted_at", "newly_marked") == [(NOON, False)]
    assert payloads(raw)["gone"] == {**deleted_row, "deleted_at": NOON.isoformat()}
    assert raw.extent() == extent == compute_extent(raw.records())


def test_ingest_quarantines_invalid_lines_verbatim(spark, warehouse, tmp_path):
    # The invalid line is synthetic test data.
    invalid_line = ' {"txn_id": "b",  "amount": "12,50"}'
    input_path = tmp_path / "day.jsonl"
    input_path.write_text(
        "\n".join(
            [
                '{"txn_id": "a", "side": "sell"}',
                invalid_line,
                '{"txn_id": "a", "side": "buy"}',
            ]
        )
    )
    typed_df = ingest(warehouse, read_json_lines(spark, str(input_path), "body"))
    assert tuples(typed_df, "txn_id", "side", "line_count") == [("a", "buy", 2)]
    quarantined_df = warehouse.table("quarantined_transaction_lines").read()
    assert tuples(quarantined_df.drop("line_id")) == [
        ("day.jsonl", "bad_amount", invalid_line)
    ]


def test_quarantine_rerun_adds_no_duplicates(spark, awkward_dir, tmp_path):
    first_run = tuples(quarantine_transaction_lines(spark, awkward_dir, str(tmp_path)))
    assert (
        first_run
        and tuples(quarantine_transaction_lines(spark, awkward_dir, str(tmp_path)))
        == first_run
    )

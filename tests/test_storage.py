"""Tests for atomic table commits, bucketing, scratch storage and the daily archive."""

import json
import random
from dataclasses import asdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from floodmark.cli import main
from floodmark.operators.keyed import filter_newer_records, anti_join
from floodmark.storage.archive import DailyArchive, commit_days
from floodmark.storage.files import Folder, delete_if_owned
from floodmark.storage.scratch import materialize, scratch_path
from floodmark.storage.table import BUCKETS_SETTING, Table
from tests.support import at, get_file_mtimes, final_plan, frame, tuples

KEY_VALUE_SCHEMA = "k int, v int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "it's a table"), key=["k"])


@pytest.mark.parametrize("buckets", [0, 3])
def test_upserts_and_offers_match_dict_model_across_compactions(
    spark, table, set_conf, buckets
):
    set_conf(BUCKETS_SETTING, buckets)
    rng, expected, touched_keys = random.Random(3), {}, set()
    table.create_if_missing(KEY_VALUE_SCHEMA)
    for (
        action
    ) in "offer upsert offer offer upsert upsert offer compact upsert offer upsert".split():
        batch = {key: rng.randrange(100) for key in rng.sample(range(12), 5)}
        if action == "compact":
            table.compact()
            assert len(table.commit().folders) == 1
        elif action == "upsert":
            table.upsert(frame(spark, KEY_VALUE_SCHEMA, *batch.items()))
            expected |= batch
        else:
            table.offer(
                table.stage(frame(spark, KEY_VALUE_SCHEMA, *batch.items())), ["v"]
            )
            expected |= {
                key: value
                for key, value in batch.items()
                if value > expected.get(key, -1)
            }
        assert tuples(table.read()) == sorted(expected.items())
        if table.version() > 7 and action != "compact":
            touched_keys |= batch.keys()
    assert tuples(table.upserted_since(7)) == [
        (key, expected[key]) for key in sorted(touched_keys)
    ]


@pytest.mark.parametrize("buckets", [0, 3])
def test_upsert_preserves_base_and_replace_preserves_bucket_count(
    spark, table, set_conf, buckets
):
    set_conf(f"{BUCKETS_SETTING}.{table.name}", buckets)
    table.create_if_missing(KEY_VALUE_SCHEMA)
    set_conf(f"{BUCKETS_SETTING}.{table.name}", 5)
    set_conf("spark.sql.shuffle.partitions", 7)
    for _ in range(2):
        table.replace(frame(spark, KEY_VALUE_SCHEMA, (-1, 0)))
        replace_commit = table.commit()
        table.upsert(spark.range(20_000).selectExpr("int(id) k", "hash(id) v"))
        upsert_commit = table.commit()
        assert (upsert_commit.version, upsert_commit.base) == (
            replace_commit.version + 1,
            replace_commit.base,
        )
        assert replace_commit.buckets == upsert_commit.buckets == buckets
    assert table.read().count() == 20_001


def test_offers_and_upserts_share_batch_list_and_write_only_their_batch(spark, table):
    table.replace(frame(spark, KEY_VALUE_SCHEMA, (1, 5), (2, 5), (3, 5)))
    table.offer(
        table.stage(frame(spark, KEY_VALUE_SCHEMA, (1, 9), (2, 9), (3, 0))), ["v"]
    )
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (1, 1)))
    assert len(table.commit().batches) == 2 and not table.unused_folders()
    assert tuples(table.read()) == [(1, 1), (2, 9), (3, 5)]


def test_reads_legacy_commit_file_with_separate_offers_list(spark, table, tmp_path):
    table.replace(frame(spark, KEY_VALUE_SCHEMA, (1, 5), (2, 5)))
    staged = table.stage(frame(spark, KEY_VALUE_SCHEMA, (1, 9), (2, 0)))
    legacy_commit = asdict(table.commit()) | {
        "version": 2,
        "offers": [staged.path.rpartition("/")[2]],
        "order": ["v"],
    }
    del legacy_commit["offered"]
    (tmp_path / table.name / "commits/0000000002.json").write_text(
        json.dumps(legacy_commit)
    )
    assert tuples(table.read()) == [(1, 9), (2, 5)]


def test_scan_count_does_not_grow_with_commit_count(spark, table):
    def count_parquet_scans():
        return [
            final_plan(df).count("Scan parquet")
            for df in (table.read(), table.upserted_since(1))
        ]

    table.replace(frame(spark, KEY_VALUE_SCHEMA, (-1, 0)))
    for i in range(12):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, (i % 2, i)))
        if i == 1:
            baseline_counts = count_parquet_scans()
    assert (
        count_parquet_scans() == baseline_counts
        and table.commit().base == table.commit(1).base
    )
    assert tuples(table.upserted_since(1)) == [(0, 10), (1, 11)]


def test_rejects_batch_staged_before_another_commit(spark, table):
    table.replace(frame(spark, KEY_VALUE_SCHEMA, (1, 0)))
    stale_batch = table.stage(frame(spark, KEY_VALUE_SCHEMA, (1, 1)))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (1, 2)))
    with pytest.raises(ValueError, match="has changed"):
        table.upsert(stale_batch)


def test_read_does_not_shuffle_bucketed_table(spark, table, set_conf):
    set_conf(BUCKETS_SETTING, 8)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    table.replace(spark.range(1000).selectExpr("int(id) k", "0 v"))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (1, 1)))
    plan = final_plan(table.read())
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if not catalog_table.isTemporary
    ]


@pytest.mark.parametrize("action", ["upsert", "offer"])
def test_batches_are_broadcast_only_below_row_threshold(spark, table, action):
    def write_batch(start, end):
        staged = table.stage(spark.range(start, end).selectExpr("int(id) k", "1 v"))
        if action == "upsert":
            table.upsert(staged)
        else:
            table.offer(staged, ["v"])

    def count_by_value():
        return table.read().groupBy("v").count()

    table.replace(frame(spark, KEY_VALUE_SCHEMA, (-1, 0), (0, 0)))
    write_batch(0, 60_000)
    assert "Broadcast" in final_plan(count_by_value())
    write_batch(60_000, 120_000)
    assert "Broadcast" not in final_plan(count_by_value())
    assert tuples(count_by_value()) == [(0, 1), (1, 120_000)]
    table.compact()
    write_batch(-1, 0)
    assert "Broadcast" in final_plan(count_by_value())


def test_cli_compact_rebuckets_table(spark, warehouse):
    table = warehouse.table("pairs", "k")
    table.replace(frame(spark, KEY_VALUE_SCHEMA, (1, 0), (2, 0)))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (1, 1)))
    main(["compact", warehouse.path, "pairs", "--buckets", "4"])
    bucketed_commit = table.commit()
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (3, 2)))
    assert bucketed_commit.buckets == 4 and table.commit().base == bucketed_commit.base
    assert tuples(table.read()) == [(1, 1), (2, 0), (3, 2)]
    assert tuples(table.upserted_since(1)) == [(1, 1), (3, 2)]
    assert len(table.unused_folders()) == 2


def test_batch_lookup_does_not_shuffle_bucketed_table(spark, table, set_conf):
    set_conf(BUCKETS_SETTING, 8)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    table.replace(spark.range(1000).selectExpr("int(id) k", "0 v"))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, (1, 1)))
    batch_df = frame(spark, KEY_VALUE_SCHEMA, (1, 1), (2, 1))
    for df in (
        filter_newer_records(batch_df, table.read(), ["k"], ["v"]),
        anti_join(table.read(), batch_df, ["k"]),
    ):
        plan_lines = final_plan(df).splitlines()
        scan_index = next(
            i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
        )
        join_indices = [
            i for i in range(scan_index) if "SortMergeJoin" in plan_lines[i]
        ]
        assert "Exchange" not in "".join(plan_lines[join_indices[-2] : scan_index])


def test_failed_and_staged_writes_are_not_visible_to_readers(spark, table):
    table.replace(frame(spark, KEY_VALUE_SCHEMA, (1, 1)))
    table.stage(frame(spark, KEY_VALUE_SCHEMA, (1, 2)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(0, 8, 1, 8).selectExpr("int(id) k", "int(1 div (id - 7)) v")
        )
    assert (table.version(), tuples(table.read())) == (1, [(1, 1)])


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(frame(spark, KEY_VALUE_SCHEMA, (1, 1)))
    snapshot_df = table.read()
    table.replace(frame(spark, KEY_VALUE_SCHEMA, (2, 2)))
    assert tuples(snapshot_df) == tuples(table.read(version=1)) == [(1, 1)]
    assert tuples(table.read()) == [(2, 2)]
    with pytest.raises(ValueError, match="replaced whole"):
        table.upserted_since(1)


def test_upsert_on_composite_key_is_null_safe(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["a", "b"])
    schema = "a int, b int, v int"
    table.upsert(frame(spark, schema, (1, None, 1), (1, 1, 1)))
    table.upsert(frame(spark, schema, (1, None, 2)))
    assert tuples(table.read()) == [(1, None, 2), (1, 1, 1)]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    materialized = materialize(spark.range(5), "numbers", total=F.sum("id"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized.path.startswith(
        checkpoint_dir
    ) and materialized.path != scratch_path(spark, "numbers")
    assert (materialized.count, materialized.measures) == (5, {"total": 10})


def test_deletes_only_folders_created_by_current_run(spark, tmp_path):
    owned_path = materialize(spark.range(5), "numbers").path
    assert delete_if_owned(spark, owned_path) and not Folder(spark, owned_path).has(".")
    assert not delete_if_owned(spark, str(tmp_path)) and tmp_path.exists()


def test_archive_reads_and_appends_only_date_partitions_in_batch(spark, tmp_path):
    schema = "change_id bigint, committed_at timestamp"
    archive = DailyArchive(spark, str(tmp_path), schema)
    first, second, third = [
        (i, at(f"2025-07-0{day}T23:59:59")) for i, day in enumerate("122")
    ]

    def append_changes(*changes):
        batch_df = frame(spark, schema, *changes)
        archive.append_new(batch_df, commit_days(batch_df))

    append_changes(first, first, second)
    first_day_mtimes = get_file_mtimes(tmp_path / "commit_day=2025-07-01")
    append_changes(second, third)
    assert tuples(archive.read(), "change_id") == [(0,), (1,), (2,)]
    assert get_file_mtimes(tmp_path / "commit_day=2025-07-01") == first_day_mtimes
    assert all(
        "07-02" in file for file in archive.read([date(2025, 7, 2)]).inputFiles()
    )

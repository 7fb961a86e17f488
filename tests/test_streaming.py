"""Tests that sinks produce the same tables regardless of ordering, duplicates, batching and failures."""

from collections import Counter
from contextlib import suppress
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from floodmark.cli import main
from floodmark.plans.statements import build_statement
from floodmark.sources.exports import Exports
from floodmark.storage.archive import DailyArchive
from floodmark.storage.files import Folder
from floodmark.storage.table import Table
from floodmark.streaming import derived_tables, journals, raw_tables
from floodmark.streaming.feeds import start_stream, merge_feeds, read_landing_stream
from tests.support import assert_matches_sql, at, final_plan, frame, tuples

JOBS = [
    raw_tables.stream_upsert_transactions,
    raw_tables.stream_load_user_documents,
    journals.stream_archive_changes,
    journals.stream_enrich_transactions,
    journals.stream_hourly_change_counts,
    derived_tables.stream_maintain_fact,
    derived_tables.stream_plan_balances,
    derived_tables.stream_orphan_alerts,
]


class Crash(Exception):
    pass


def crash_after(write):
    def wrapper(*args, **kwargs):
        write(*args, **kwargs)
        raise Crash

    return wrapper


def deliver_badly(exports, sink):
    """Apply two overlapping, out-of-order batches; the second crashes after its first write and is retried."""
    changes_df = merge_feeds({feed: exports.table(feed) for feed in sink.feeds})
    hash_bucket = F.pmod(F.xxhash64("change_id"), F.lit(5))
    sink.apply(changes_df.where(hash_bucket <= 2))
    with pytest.MonkeyPatch.context() as patch, suppress(Crash):
        patch.setattr(Table, "upsert", crash_after(Table.upsert))
        patch.setattr(DailyArchive, "append_new", crash_after(DailyArchive.append_new))
        sink.apply(changes_df.where(hash_bucket >= 2))
        pytest.fail("The sink wrote nothing")
    sink.apply(changes_df.where(hash_bucket >= 2))
    return sink.read()


@pytest.mark.parametrize("job", JOBS)
def test_sink_tolerates_reordering_duplicates_and_retries(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(f"{job.__module__}.replay", deliver_badly)
    assert_matches_sql(
        job(spark, awkward_dir), awkward_dir, build_statement(job.__name__)
    )


def die_before_job_commit(write):
    """Wrap a write to simulate an application killed after task commit but before job commit."""

    def wrapper(writer, path, **kwargs):
        write(
            writer,
            f"{path}/_temporary/0/task_202507010000000000_0001_m_000000",
            **kwargs,
        )
        assert list(Path(path.removeprefix("file:")).rglob("*.parquet"))
        raise Crash

    return wrapper


def deliver_interrupted(exports, sink):
    """Apply one batch that crashes during its write, then during file publishing, and succeeds on retry."""
    changes_df = merge_feeds({feed: exports.table(feed) for feed in sink.feeds})
    failure_points = [
        (DataFrameWriter, "parquet", die_before_job_commit),
        (Folder, "rename", crash_after),
    ]
    for target_class, method_name, inject_failure in failure_points:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
            patch.setattr(
                target_class,
                method_name,
                inject_failure(getattr(target_class, method_name)),
            )
            sink.apply(changes_df)
    sink.apply(changes_df)
    return sink.read()


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.__module__ == journals.__name__]
)
def test_retrying_interrupted_append_creates_no_duplicates(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(journals, "replay", deliver_interrupted)
    assert_matches_sql(
        job(spark, awkward_dir), awkward_dir, build_statement(job.__name__)
    )


def test_stream_resumes_from_checkpoint_and_retries_failed_batch(spark, tmp_path):
    class RecordingSink:
        def __init__(self):
            self.batches = []

        def apply(self, batch_df):
            assert (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            self.batches.append(tuples(batch_df, "change_id"))
            if len(self.batches) == 2:
                raise Crash

    def write_landing_file(change_id):
        change_df = frame(spark, "plan_changes", {"change_id": change_id})
        change_df.write.parquet(str(tmp_path / f"plan_changes/{change_id}"))

    def run_stream():
        stream_df = read_landing_stream(spark, str(tmp_path), "plan_changes")
        start_stream(stream_df, sink, str(tmp_path / "progress")).awaitTermination()

    sink = RecordingSink()
    write_landing_file(1)
    run_stream()
    write_landing_file(2)
    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert sink.batches == [[(1,)], [(2,)], [(2,)]]


def test_balances_recover_after_crash_when_next_batch_differs(
    spark, warehouse, monkeypatch
):
    def make_deposit_batch(change_id):
        change = {
            "change_id": change_id,
            "committed_at": at("2025-07-01T00:00:00"),
            "txn_id": str(change_id),
        }
        transaction = {"plan_id": "p", "side": "buy", "amount": Decimal(change_id)}
        return merge_feeds(
            {
                "transaction_changes": frame(
                    spark, "transaction_changes", change | transaction
                )
            }
        )

    sink = derived_tables.BalanceSink(warehouse).start_from(
        frame(spark, "savings_transaction")
    )
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Table, "upsert", crash_after(Table.upsert))
        sink.apply(make_deposit_batch(1))
    sink.apply(make_deposit_batch(2))
    assert tuples(sink.read()) == [("p", None, 2, Decimal(3))]


def test_cli_streams_from_landing_folder(spark, warehouse, tmp_path, capsys):
    transaction = {"txn_id": "t", "plan_id": "p", "side": "buy", "amount": Decimal(5)}
    sink = derived_tables.BalanceSink(warehouse).start_from(
        frame(spark, "savings_transaction", transaction)
    )
    change = {
        **transaction,
        "plan_id": "q",
        "change_id": 1,
        "committed_at": at("2025-07-01T00:00:00"),
    }
    for delivery in ("first", "copy"):
        path = tmp_path / "landing/transaction_changes" / delivery
        frame(spark, "transaction_changes", change).write.parquet(str(path))
        main(["stream", warehouse.path, "balances", str(tmp_path / "landing")])
        assert tuples(sink.read()) == [("q", None, 1, Decimal(5))]
    main(["unused", warehouse.path])
    assert capsys.readouterr().out.count("live_contributions") == 1


def test_alert_is_retracted_only_by_plan_committed_within_grace_period(
    spark, warehouse
):
    sink = derived_tables.OrphanAlertSink(warehouse).start_from(
        frame(spark, "savings_plan")
    )

    def apply_change(feed, change_id, commit_time):
        change = {
            "change_id": change_id,
            "plan_id": "p",
            "committed_at": at(f"2025-07-01T{commit_time}"),
        }
        feeds = {
            name: frame(spark, name, *[change] * (name == feed)) for name in sink.feeds
        }
        sink.apply(merge_feeds(feeds))
        return tuples(sink.read(), "change_id")

    assert apply_change("transaction_changes", 7, "10:00:00") == [(7,)]
    assert apply_change("plan_changes", 2, "11:00:00.000001") == [(7,)]
    assert apply_change("plan_changes", 1, "11:00:00") == []


def test_alert_lookup_uses_skew_join_for_hot_plan_id(spark, warehouse, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    alerts_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id change_id",
        "'t' txn_id",
        "if(id % 3 = 0, 'hot', string(id)) plan_id",
        "now() committed_at",
        "true is_open",
    )
    sink = derived_tables.OrphanAlertSink(warehouse)
    sink.alerts.replace(alerts_df)
    assert "skew=true" in final_plan(
        sink.waiting_for(alerts_df.groupBy("plan_id").count())
    )


def test_batch_reads_no_raw_table_and_each_derived_table_once(
    spark, warehouse, awkward_dir, monkeypatch
):
    exports = Exports(spark, awkward_dir)
    read_counts = Counter()
    read = Table.read
    raw_sink = raw_tables.RawTransactionSink(warehouse)
    raw_sink.raw.import_if_missing(exports.payloads(raw_sink.raw.dataset))
    sinks = [
        raw_sink,
        derived_tables.FactSink(warehouse).start_from(
            exports.transactions(), exports.plans()
        ),
        derived_tables.BalanceSink(warehouse).start_from(exports.transactions()),
        derived_tables.OrphanAlertSink(warehouse).start_from(exports.plans()),
    ]
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args: read_counts.update([table.name]) or read(table, *args),
    )
    for sink in sinks:
        sink.apply(merge_feeds({feed: exports.table(feed) for feed in sink.feeds}))
    assert (
        set(read_counts.values()) == {1} and raw_sink.raw.table.name not in read_counts
    )


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for change_id in range(3):
        change_df = frame(spark, "plan_changes", {"change_id": change_id})
        change_df.write.parquet(str(tmp_path / f"plan_changes/{change_id}"))
    batches = []
    sink = SimpleNamespace(
        apply=lambda batch_df: batches.append(tuples(batch_df, "change_id"))
    )
    stream_df = read_landing_stream(spark, str(tmp_path), "plan_changes", batch_bytes=1)
    start_stream(stream_df, sink, str(tmp_path / "progress")).awaitTermination()
    assert sorted(batches) == [[(0,)], [(1,)], [(2,)]]

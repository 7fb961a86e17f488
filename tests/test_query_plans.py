"""Tests for physical plan properties that affect performance on a large cluster."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from floodmark.catalog import discover_jobs
from floodmark.operators.ordered import SLICE_ROWS_SETTING
from floodmark.plans.loading.files import validate_transactions
from floodmark.session import as_struct
from floodmark.sources.exports import SCHEMAS, Exports
from floodmark.storage.layout import Layout
from floodmark.storage.scratch import materialize
from floodmark.streaming.derived_tables import BalanceSink, FactSink, OrphanAlertSink
from floodmark.streaming.feeds import merge_feeds
from floodmark.streaming.journals import EnrichedTransactionSink
from tests.support import final_plan

JOBS = discover_jobs()
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if {"reports", "quality"} & {*job.__module__.split(".")}
]


@pytest.fixture
def plan_of(spark, awkward_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    return (
        lambda name: JOBS[name](spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.fixture
def written(set_conf, monkeypatch):
    """Capture every DataFrame that the test writes to a table or to scratch space."""
    written_dfs, original_write = [], Layout.write
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    monkeypatch.setattr(
        Layout,
        "write",
        lambda layout, rows, path: written_dfs.append(rows)
        or original_write(layout, rows, path),
    )
    return written_dfs


def count_scans(location, dfs):
    leaves_per_plan = [
        df._jdf.queryExecution().sparkPlan().collectLeaves() for df in dfs
    ]
    return sum(
        location in leaves.apply(i).simpleString(100)
        for leaves in leaves_per_plan
        for i in range(leaves.size())
    )


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(plan_of, name):
    plan = plan_of(name)
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Cartesian", "Broadcast")
        if keyword in plan
    ]


def test_report_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<plan_id:string>" in plan_of("approx_hot_plans")


def test_filters_do_not_reparse_payload(spark, awkward_dir, plan_of):
    plan = plan_of("reconcile_daily_totals")
    # Exclude the conditional from_json call, which runs only when a string field holds a fractional number.
    assert plan.count("from_json(") - plan.count(") regexp_replace(from_json(") == 1
    validated_df = validate_transactions(
        Exports(spark, awkward_dir).table("transaction_lines")
    )
    assert final_plan(validated_df.where("reason is null")).count("parseJson(") == 1


def test_match_sells_to_buys_shuffles_once_without_large_accounts(plan_of):
    assert plan_of("match_sells_to_buys").count("Exchange") == 1


@pytest.mark.parametrize(
    "name, tables, most",
    [
        # One scan each for the sample, the first window and its per-slice aggregates.
        ("plan_history", ["savings_plan", "plan_changes"], 3),
        ("customer_velocity", ["savings_plan", "savings_transaction"], 1),
        (
            "check_marts",
            ["staging_users", "staging_savings_plan", "staging_savings_transaction"],
            1,
        ),
    ],
)
def test_slicing_and_checks_do_not_multiply_source_scans(
    spark, awkward_dir, set_conf, written, name, tables, most
):
    set_conf(SLICE_ROWS_SETTING, 3)
    result_df = JOBS[name](spark, awkward_dir)
    for table in tables:
        assert 1 <= count_scans(f"/{table}.parquet", [*written, result_df]) <= most


def test_owner_change_batch_scans_live_fact_table_once(
    spark, awkward_dir, warehouse, written
):
    exports = Exports(spark, awkward_dir)
    sink = FactSink(warehouse).start_from(exports.transactions(), exports.plans())
    changes_df = merge_feeds({feed: exports.table(feed) for feed in sink.feeds})
    sink.apply(changes_df.withColumn("customer_uid", F.lit("heir")))
    assert count_scans("/live_fct_transactions/", written) == 1
    assert not sink.read().where("user_id = 'heir'").isEmpty()


LARGE_ROW_COUNT = 110_000


def generate_large_table(spark, table, *extra_exprs):
    """Generate rows with unique plan and transaction IDs, in files far below Spark's broadcast threshold."""
    df = spark.range(LARGE_ROW_COUNT).selectExpr(
        "concat('t', id) txn_id", "concat('p', id) plan_id", "'buy' side", *extra_exprs
    )
    return materialize(df.to(as_struct(SCHEMAS[table])), table).rows


def make_enrichment_sink(warehouse, plans_df):
    sink = EnrichedTransactionSink(warehouse)
    sink.plans.replace(plans_df)
    return sink


@pytest.mark.parametrize(
    "name, outcome, count",
    [
        ("fact", "user_id = 'heir' AND amount = 2", LARGE_ROW_COUNT),
        ("balances", "balance = 2", LARGE_ROW_COUNT),
        ("alerts", "true", 0),
        ("enriched", "user_id = 'founder' AND amount = 2", LARGE_ROW_COUNT),
    ],
)
def test_sink_does_not_broadcast_large_batch(
    spark, warehouse, monkeypatch, name, outcome, count
):
    transactions_df = generate_large_table(spark, "savings_transaction", "1 amount")
    plans_df = generate_large_table(spark, "savings_plan", "'founder' customer_uid")
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    sink = {
        "fact": lambda: FactSink(warehouse).start_from(transactions_df, plans_df),
        "balances": lambda: BalanceSink(warehouse).start_from(transactions_df),
        "alerts": lambda: OrphanAlertSink(warehouse).start_from(plans_df),
        "enriched": lambda: make_enrichment_sink(warehouse, plans_df),
    }[name]()
    change_exprs = [
        "id change_id",
        "timestamp'2025-07-01' committed_at",
        "2 amount",
        "'heir' customer_uid",
    ]
    sink.apply(
        merge_feeds(
            {
                feed: generate_large_table(spark, feed, *change_exprs)
                for feed in sink.feeds
            }
        )
    )
    for df in (*written_dfs, sink.read()):
        assert "Broadcast" not in df._jdf.queryExecution().sparkPlan().toString()
    assert sink.read().where(outcome).count() == sink.read().count() == count

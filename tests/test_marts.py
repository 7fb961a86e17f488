"""Tests for building, refreshing and exporting the marts."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from floodmark.datasets import PLANS, TRANSACTIONS
from floodmark.operators.incremental import load_table
from floodmark.plans.marts.build import (
    MartBuilder,
    StoredModels,
    build_marts,
    dim_savings_plans,
    mart_table,
)
from floodmark.plans.marts.export import MonthlyExport
from floodmark.plans.marts.models import Models
from floodmark.plans.marts.refresh import refresh_fact
from floodmark.plans.reports.customers import customer_summary, user_summaries
from tests.support import at, get_file_mtimes, frame, tuples, write_exports


def test_failed_build_preserves_previous_table(spark, warehouse, tmp_path_factory):
    def build(amount):
        payloads = [{"data": f'{{"plan_id": "p", "amount": {amount}}}'}]
        export_dir = write_exports(
            tmp_path_factory.mktemp("raw"), staging_savings_plan=payloads
        )
        dim_savings_plans(spark, export_dir, warehouse.path)

    build("1.005")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        build("1e16")
    assert tuples(mart_table(warehouse, "dim_savings_plans").read(), "amount") == [
        (Decimal("1.01"),)
    ]


def test_rebuild_overwrites_marts(spark, awkward_dir, warehouse):
    first_run = tuples(build_marts(spark, awkward_dir, warehouse.path))
    assert tuples(build_marts(spark, awkward_dir, warehouse.path)) == first_run
    join_sql = (
        "SELECT count(*) FROM fct_transactions f JOIN dim_users u ON f.user_id = u.{}"
    )
    assert spark.sql(join_sql.format("uid")).first()[0] > 0
    assert spark.sql(join_sql.format("user_id")).first()[0] == 0


def test_builder_picks_up_data_loaded_between_builds(spark, warehouse):
    builder = MartBuilder(warehouse)
    for day in (1, 2):
        plan = {"plan_id": f"p{day}", "updated_at": at(f"2025-01-0{day}T00:00:00")}
        load_table(warehouse.raw(PLANS), frame(spark, "savings_plan", plan))
        assert builder.build_plans().count() == day


def test_report_from_stored_marts_matches_report_from_exports(
    spark, awkward_dir, warehouse
):
    build_marts(spark, awkward_dir, warehouse.path)
    assert tuples(user_summaries(StoredModels(warehouse))) == tuples(
        customer_summary(spark, awkward_dir)
    )


def test_incremental_refresh_covers_all_loads_since_last_refresh(spark, warehouse):
    def load(day, owners, transactions):
        timestamp_field = {
            "updated_at": at("2025-01-01T00:00:00") + timedelta(days=day)
        }
        plan_rows = [
            {"plan_id": plan_id, "customer_uid": uid, **timestamp_field}
            for plan_id, uid in owners.items()
        ]
        txn_rows = [
            {"txn_id": txn_id, "plan_id": plan_id, **timestamp_field}
            for txn_id, plan_id in transactions.items()
        ]
        load_table(warehouse.raw(PLANS), frame(spark, "savings_plan", *plan_rows))
        load_table(
            warehouse.raw(TRANSACTIONS), frame(spark, "savings_transaction", *txn_rows)
        )

    load(
        0,
        {"p": "ann", "q": "bo", "s": "di"},
        {"1": "p", "2": "p", "3": "q", "4": "r", "5": "s"},
    )
    refresh_fact(warehouse)
    load(1, {"p": None, "q": "cy"}, {"2": "p"})
    load(2, {"q": "bo", "r": "cy"}, {"6": "s"})
    assert tuples(refresh_fact(warehouse), "txn_id", "user_id", "change_kind") == [
        ("1", None, "owner_changed"),
        ("2", None, "updated"),
        ("4", "cy", "owner_changed"),
        ("6", "di", "inserted"),
    ]
    assert tuples(refresh_fact(warehouse)) == []
    assert tuples(warehouse.table("fct_transactions").read()) == tuples(
        Models(warehouse).fact
    )

    load(3, {"s": "eve"}, {})
    MartBuilder(warehouse).build_plans()
    refresh_fact(warehouse)
    assert tuples(warehouse.table("fct_transactions").read()) == tuples(
        Models(warehouse).fact
    )


def test_export_overwrites_only_selected_month_partitions(spark, tmp_path):
    def make_fact_df(*months):
        schema = "user_id string, amount int, txn_timestamp timestamp_ntz, deleted_at timestamp_ntz"
        timestamps = [month and datetime(2025, month, 1) for month in months]
        return frame(
            spark, schema, *({"txn_timestamp": timestamp} for timestamp in timestamps)
        )

    export = MonthlyExport(spark, str(tmp_path))
    partition_dirs = dict(
        tuples(export.publish(make_fact_df(1, 2, 3, None)), "txn_month", "folder")
    )
    january_mtimes = get_file_mtimes(partition_dirs["2025-01"])
    manifest_df = export.publish(
        make_fact_df(1, 1, 2, 2), months=["2025-02", "2025-03"]
    )
    manifest_rows = tuples(manifest_df, "txn_month", "row_count", "folder")
    assert [row[:2] for row in manifest_rows] == [
        ("2025-01", 1),
        ("2025-02", 2),
        ("unknown", 1),
    ]
    assert get_file_mtimes(manifest_rows[0][2]) == january_mtimes
    for month, row_count, partition_dir in manifest_rows:
        assert Path(partition_dir).name == f"txn_month={month}"
        assert spark.read.parquet(partition_dir).count() == row_count

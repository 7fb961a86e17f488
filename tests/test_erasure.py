"""Tests for user data erasure. All users and plans are synthetic."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from floodmark.datasets import EXPORT_TIME, PLANS, TRANSACTIONS, USERS
from floodmark.operators.incremental import load_documents
from floodmark.plans.marts.build import MartBuilder, StoredModels
from floodmark.plans.marts.erasure import erase
from floodmark.plans.marts.refresh import refresh_fact
from tests.support import frame, tuples

PAYLOADS = {
    USERS: [
        '{"_id": "gone-1", "Uid": "gone-uid"}',
        '{"_id": "gone-2", "Uid": "both"}',
        '{"_id": "c", "Uid": "both"}',
    ],
    PLANS: [
        '{"plan_id": "p", "customer_uid": "gone-uid", "amount": 1.50}',
        '{"plan_id": "q", "customer_uid": "both"}',
    ],
    TRANSACTIONS: [
        '{"txn_id": "1", "plan_id": "p"}',
        '{"txn_id": "2", "plan_id": "q"}',
    ],
}


@pytest.fixture
def leaving(spark, warehouse):
    for dataset, payloads in PAYLOADS.items():
        warehouse.raw(dataset).import_if_missing(
            frame(spark, "data string", *([text] for text in payloads))
        )
    invalid_df = frame(
        spark,
        "user_documents",
        (1, '{"_id": "gone-1", "last_updated_at": null}'),
        (2, "{"),
    )
    load_documents(warehouse.raw(USERS), invalid_df, EXPORT_TIME)
    MartBuilder(warehouse).build_all()
    return frame(spark, "user_id string", ["gone-1"], ["gone-2"], ["gone-2"], [None])


def test_erasure_purges_users_from_all_files_and_is_idempotent(warehouse, leaving):
    def snapshot_tables():
        return {table.name: tuples(table.read()) for table in warehouse.tables()}

    result = erase(warehouse, leaving)
    assert (tuples(result.unlinked_plans), result.remaining_folders) == ([("p",)], [])
    assert tuples(warehouse.payloads(PLANS)) == [
        (text.replace('"gone-uid"', "null"),) for text in PAYLOADS[PLANS]
    ]
    assert tuples(StoredModels(warehouse).fact, "txn_id", "user_id") == [
        ("1", None),
        ("2", "both"),
    ]
    assert tuples(warehouse.raw(USERS).rejects.read(), "data") == [("{",)]
    assert "gone" not in str(
        [
            pq.read_table(file).to_pylist()
            for file in Path(warehouse.path).rglob("*.parquet")
        ]
    )

    before = snapshot_tables()
    assert (
        not tuples(erase(warehouse, leaving).unlinked_plans)
        and snapshot_tables() == before
    )
    assert not tuples(refresh_fact(warehouse))


def test_folders_from_previous_runs_are_reported_but_not_deleted(warehouse, leaving):
    data_path = Path(warehouse.path, "dim_users/data")
    previous_run_dir = shutil.copytree(
        next(data_path.iterdir()), data_path / "0000000000-earlier"
    )
    assert [
        Path(folder).name for folder in erase(warehouse, leaving).remaining_folders
    ] == [previous_run_dir.name]
    assert previous_run_dir.exists()

"""Tests that catalog views match their underlying tables when read from other sessions."""

from uuid import uuid4

import pytest

from floodmark.datasets import LOAD_ORDER, PLANS
from floodmark.operators.incremental import load_table
from floodmark.plans.loading.loads import load_all_sources, init_warehouse_from_exports
from floodmark.plans.marts.build import MART_KEYS, VIEWS, MartBuilder
from floodmark.plans.marts.models import Models
from floodmark.plans.marts.published import publish_models
from floodmark.plans.marts.refresh import refresh_fact
from floodmark.publishing import set_publish_database
from floodmark.sources.exports import Exports
from floodmark.storage.warehouse import Warehouse
from tests.support import at, frame, tuples


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


def test_view_matches_table_after_each_commit_type(spark, tmp_path, database):
    schema = "k int, `the v` int"
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    set_publish_database(spark, warehouse.path, database)
    table = Warehouse(spark, warehouse.path).table("pairs", "k")
    reader_session = spark.newSession()

    def upsert_if_newer(*rows):
        table.offer(table.stage(frame(spark, schema, *rows)), ["the v"])

    for commit in (
        lambda: table.create_if_missing(schema),
        lambda: table.replace(frame(spark, schema, (1, 5), (2, None), (3, 5))),
        lambda: table.upsert(frame(spark, schema, (3, 9), (4, 5))),
        lambda: table.upsert(frame(spark, schema, (3, 1))),
        lambda: upsert_if_newer((1, 4), (2, 0), (3, 7), (5, None)),
        lambda: upsert_if_newer((3, 2), (4, 6)),
        table.compact,
        lambda: table.replace(frame(spark, schema)),
    ):
        commit()
        assert tuples(reader_session.table(f"{database}.pairs")) == tuples(table.read())
    with pytest.raises(ValueError, match="already published"):
        set_publish_database(spark, warehouse.path, "another")


def test_new_session_reads_all_models_after_refresh_and_failed_build(
    spark, awkward_dir, database
):
    def read_published_views(names):
        reader_session = spark.newSession()
        reader_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        return [
            tuples(reader_session.sql(f"SELECT * FROM {database}.{name}"))
            for name in names
        ]

    def compute_expected_rows():
        models = Models(warehouse)
        users, plans, transactions, fact = map(
            tuples, (models.users, models.plans, models.transactions, models.fact)
        )
        return [users, plans, transactions, users, plans, fact]

    warehouse = init_warehouse_from_exports(Exports(spark, awkward_dir), LOAD_ORDER)
    MartBuilder(warehouse).build_all()
    publish_models(warehouse, database)
    assert read_published_views([*VIEWS, *MART_KEYS]) == (
        initial := compute_expected_rows()
    )

    load_all_sources(spark, awkward_dir, warehouse.path)
    MartBuilder(warehouse).build_users()
    refresh_fact(warehouse)
    assert (
        read_published_views([*VIEWS, *MART_KEYS])
        == (refreshed := compute_expected_rows())
        != initial
    )

    # The amount is deliberately not a number.
    invalid_df = frame(
        spark,
        "plan_id string, amount string, updated_at timestamp",
        ("p", "x", at("2030-01-01T00:00:00")),
    )
    load_table(warehouse.raw(PLANS), invalid_df)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        MartBuilder(warehouse).build_fact()
    assert read_published_views(MART_KEYS) == refreshed[3:]

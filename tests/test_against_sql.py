"""Check that every job with a ``.sql`` file returns the same rows as that reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from floodmark.catalog import discover_jobs
from floodmark.operators.ordered import SLICE_ROWS_SETTING
from floodmark.plans.statements import build_statement, statement_names
from floodmark.storage.table import BUCKETS_SETTING
from tests.support import assert_matches_sql, data_dir

JOBS = {name: job for name, job in discover_jobs().items() if name in statement_names()}

# The edge-case ("awkward") export also exercises the large-scale code paths: slicing, bucketing and shuffle joins.
LARGE_SCALE_SETTINGS = {
    SLICE_ROWS_SETTING: 3,
    BUCKETS_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected test cases in a thread pool, each in its own Spark session, and yield their futures."""
    exports = {
        "sample": (data_dir("sf0.01"), {}),
        "awkward": (awkward_dir, LARGE_SCALE_SETTINGS),
        "empty": (empty_dir, {}),
    }

    def compare(export, name):
        export_dir, settings = exports[export]
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, str(value))
        assert_matches_sql(
            JOBS[name](session, export_dir), export_dir, build_statement(name)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["export"], case["name"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(comparisons, export, name):
    comparisons[export, name].result()

"""Compare every job that produces exact results against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundlake.definitions import definitions
from fundlake.incremental.snapshot_definition import SNAPSHOTS_SQL
from fundlake.jobs import JOBS
from tests.support import assert_same_rows, collect_rows, query_raw_tables

DEFINITION_NAME_BY_JOB = {name: name for name in JOBS if name in definitions()} | {
    "warehouse_refresh": "model_row_counts",
    "warehouse_build": "build_statuses",
    "warehouse_test": "check_summary",
    "check_bronze_layer": "bronze_check_failures",
    "check_silver_layer": "silver_check_failures",
    "check_gold_layer": "gold_check_failures",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected jobs, run concurrently as one small job leaves most cores idle."""
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == "test_job_matches_its_definition"
    ]

    def run_job(job, source_dir):
        return collect_rows(JOBS[job](spark, source_dir))

    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_indicator_snapshots_match_point_in_time_reference(spark, messy_dir):
    snapshots_df = JOBS["indicator_snapshots"](spark, messy_dir)
    assert_same_rows(snapshots_df, query_raw_tables(messy_dir, SNAPSHOTS_SQL))

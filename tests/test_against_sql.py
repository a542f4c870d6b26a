"""Every job with an exact expected result matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from duesbook.catalog import JOBS
from tests.tables import assert_matches_sql, get_reference_sql

EXACT_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]

# Jobs that must return a row, or that iterate or write output, even on empty input.
EMPTY_SENSITIVE_JOBS = [
    "branch_headcount",
    "duplicate_person_clusters",
    "export_results",
    "ledger_rollup",
    "load_source_tables",
    "organisation_ancestors",
    "remittance_advices",
    "remittance_statement",
    "scenario_run",
    "statement_after_cutoff",
    "statement_backfill",
    "stream_payment_matches",
    "stream_statement",
    "unknown_branch_bucket",
]

MAIN_JOBS = [
    "remittance_statement",
    "member_ledger",
    "settlement_delta",
    "payment_matching",
]

CASES = [
    *((name, "odd_dir", "spark") for name in EXACT_JOBS),
    *((name, "odd_dir", "spark_without_broadcasts") for name in EXACT_JOBS),
    *((name, "empty_dir", "spark") for name in EMPTY_SENSITIVE_JOBS),
    *((name, "medium_dir", "spark") for name in MAIN_JOBS),
]


def compare(name, data_dir, spark, may_be_empty):
    assert_matches_sql(
        JOBS[name](spark, data_dir),
        data_dir,
        get_reference_sql(JOBS[name]),
        may_be_empty,
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected cases concurrently, since a job on small tables uses only one core."""
    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in selected:
        name, *fixtures = case = item.callspec.params["case"]
        inputs = map(request.getfixturevalue, fixtures)
        futures[case] = pool.submit(
            compare, name, *inputs, may_be_empty="empty_dir" in fixtures
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(comparisons, case):
    comparisons[case].result()

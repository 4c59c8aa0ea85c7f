"""Tests that each job with a reference SQL definition returns exactly the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendflow.definitions import load_definition, definition_files
from lendflow.jobs import JOBS
from tests.comparing import assert_matches_sql

JOBS_WITH_DEFINITIONS = [name for name in JOBS if name in definition_files()]
# Query planning dominates the runtime on tables this small, so run several checks concurrently.
CONCURRENT_CHECKS = 6


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit a comparison for each selected test case and yield the futures by (job, dataset)."""

    def compare(job, source):
        return assert_matches_sql(
            JOBS[job](spark, source), source, load_definition(job)
        )

    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_CHECKS)
    yield {
        (job, data): pool.submit(compare, job, request.getfixturevalue(data))
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(comparisons, job, data):
    n_rows = comparisons[job, data].result()
    assert n_rows > 0 or data == "empty", "the input does not exercise this job"


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
def test_job_without_sql_definition_handles_empty_tables(spark, empty, job):
    expected_counts = {
        "approx_borrowers_by_location": 1,
        "approx_rolling_hold_patrons": 30,
    }
    assert len(JOBS[job](spark, empty).collect()) == expected_counts.get(job, 0)

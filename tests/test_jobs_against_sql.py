"""Test every job that has a reference SQL query against it, on sample and edge-case data."""

import pytest

from sectorlink.jobs import discover_jobs
from sectorlink.jobs.expected import has_expected_sql
from tests.support import assert_same_rows, run_job, run_sql, run_in_threads


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    return run_in_threads(
        lambda job: (run_job(spark, job, data_dir), run_sql(job, data_dir)),
        selected_jobs,
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if has_expected_sql(name)]
)
def test_job_matches_reference_sql(name, results):
    actual, expected = results[name].result()
    assert len(expected)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)

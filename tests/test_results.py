"""Tests for every job with an exact expected result, run on sample, edge-case and empty tables."""

import pytest

from tests.expected import EXACT_JOBS, compute_expected_rows
from tests.support import assert_same_rows, collect_rows, run_concurrently


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def runs(spark, data_dir, selected_jobs):
    return run_concurrently(
        lambda job: collect_rows(job(spark, data_dir)), selected_jobs
    )


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_returns_expected_rows(runs, data_dir, empty_dir, job):
    expected = compute_expected_rows(job, data_dir)
    assert expected or data_dir == empty_dir
    assert_same_rows(runs[job].result(), expected)

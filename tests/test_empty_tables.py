"""Tests that every job succeeds and returns no rows on empty input, as for a new company."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldcost.plans.catalog import JOBS
from tests.builders import write_tables


@pytest.fixture(scope="module")
def results(spark, selected_cases, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_job(name):
        return JOBS[name](spark, data_dir).collect()

    pool = ThreadPoolExecutor(4)
    yield {case["name"]: pool.submit(run_job, **case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows(name, results):
    assert results[name].result() == []

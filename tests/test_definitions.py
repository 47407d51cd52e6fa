"""Check every job with an exact result against its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from takebook.definitions import list_relation_names, build_relation_sql
from takebook.registry import all_jobs
from tests.compare import assert_same_rows, run_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in all_jobs().items() if name in list_relation_names()
}

# Names of the Spark session and data directory fixtures for each case.
CASES = {
    "sample": ("spark", "sample_dir"),
    "odd": ("sprawling_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a result future for each selected test. Jobs run concurrently because one small job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:

        def submit_job(name: str, case: str) -> Future:
            job_args = [request.getfixturevalue(fixture) for fixture in CASES[case]]
            return pool.submit(
                lambda: JOBS_WITH_REFERENCE_SQL[name](*job_args).toArrow()
            )

        runnable_params = [
            params
            for params in selected_params
            if params["case"] != "sample" or "TEST_DATA_DIR" in os.environ
        ]
        yield {
            (params["name"], params["case"]): submit_job(**params)
            for params in runnable_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, results, name, case):
    _, data_dir = map(request.getfixturevalue, CASES[case])
    expected = run_sql(build_relation_sql(name), data_dir)
    assert case == "empty" or expected.num_rows > 0
    assert_same_rows(results[name, case].result(), expected)

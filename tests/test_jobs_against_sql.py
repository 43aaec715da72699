"""Tests that every job expressible in SQL matches its DuckDB reference query.

Query planning dominates the runtime on tables this small, so each test's jobs run concurrently.
"""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_rows_equal, run_sql, session_settings
from tillbook.catalog import discover_jobs

JOBS = discover_jobs()


def get_reference_sql(name):
    package = JOBS[name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.duckdb_sql"), name.upper(), None)


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
MAIN_JOBS = [name for name, job in JOBS.items() if ".trace." not in job.__module__]


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs for all selected tests that use the requesting fixture."""

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def dirty_runs(request, spark, dirty_dir):
    with session_settings(spark, LARGE_DATA_CONF):
        return run_selected_jobs(request, spark, dirty_dir)


@pytest.fixture(scope="module")
def ordinary_runs(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def assert_run_matches_sql(runs, data_dir, name):
    columns, rows = runs[name].result()
    expected_columns, expected_rows = run_sql(data_dir, get_reference_sql(name))
    assert columns == expected_columns
    assert_rows_equal(rows, expected_rows)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_dirty_and_skewed_data(dirty_runs, dirty_dir, name):
    assert_run_matches_sql(dirty_runs, dirty_dir, name)
    assert dirty_runs[name].result()[
        1
    ], "the tables should give the job something to report"


@pytest.mark.parametrize("name", [name for name in MAIN_JOBS if name in JOBS_WITH_SQL])
def test_job_matches_sql_on_typical_data(ordinary_runs, small_dir, name):
    assert_run_matches_sql(ordinary_runs, small_dir, name)


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_job_handles_empty_tables(empty_runs, empty_dir, name):
    if name in JOBS_WITH_SQL:
        assert_run_matches_sql(empty_runs, empty_dir, name)
    else:
        assert empty_runs[name].result()[1] == []

"""Tests that every job expressible in SQL returns the same result as its reference query."""

import importlib
import math
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparing import assert_same_table, run_sql
from tests.sessions import LARGE_DATA_CONF
from wakeline.cli import discover_jobs

JOBS = discover_jobs()


def get_reference_sql(job: str) -> str | None:
    module, _, function = job.partition(".")
    return getattr(
        importlib.import_module(f"wakeline.plans.{module}_sql"), function.upper(), None
    )


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "realistic": small_dir,
        "awkward_as_if_large": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for all selected test cases concurrently, since a single job leaves most cores idle."""

    def run_job(job: str, dataset: str) -> pa.Table:
        session = spark.newSession()
        for key, value in (
            LARGE_DATA_CONF.items() if dataset == "awkward_as_if_large" else ()
        ):
            session.conf.set(key, value)
        return JOBS[job](session, folders[dataset]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["job"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward_as_if_large", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql(results, folders, job, tables):
    assert_same_table(
        results[job, tables].result(), run_sql(get_reference_sql(job), folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", [job for job in JOBS if not get_reference_sql(job)])
def test_job_without_reference_sql_returns_no_values_for_empty_tables(
    results, job, tables
):
    assert all(
        row.get("n_values") == 0 for row in results[job, tables].result().to_pylist()
    )


@pytest.mark.parametrize("tables", ["awkward_as_if_large"])
@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.startswith("learning") or "smoothing" in job]
)
def test_estimates_are_finite_on_edge_case_tables(results, job, tables):
    values = [
        value
        for row in results[job, tables].result().to_pylist()
        for value in row.values()
    ]
    assert values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))

"""Test that every job with a SQL definition matches it exactly on typical, edge-case and empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from hirelake import definitions
from hirelake.jobs import JOBS
from hirelake.session import CONCURRENT_JOBS
from tests.comparing import assert_matches_definition


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small job at a time would leave most cores idle."""

    def check_job(name: str, export_dir: str) -> None:
        assert_matches_definition(JOBS[name](spark, export_dir), name, export_dir)

    def submit_check(name: str, export: str) -> Future:
        return pool.submit(
            inheritable_thread_target(spark)(check_job),
            name,
            request.getfixturevalue(export),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {(case["name"], case["export"]): submit_check(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["small_export", "awkward_export", "empty_export"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in definitions.names()])
def test_job_matches_sql_definition(checks, name, export):
    checks[name, export].result()

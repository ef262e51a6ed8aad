"""Helpers for running jobs in tests."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pulsegate.operators import levels


def run_in_parallel(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Run a job for the `name` parameter of each selected test in the module that uses the requesting fixture.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    names = [
        test.callspec.params["name"]
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in names}

"""Run Spark jobs for multiple tests concurrently, as one job on tiny tables leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

MAX_CONCURRENCY = 6


def run_selected(request: pytest.FixtureRequest, func: Callable) -> Callable:
    """Call ``func`` with the parameters of each selected test that uses the requesting fixture.

    Returns a function that takes those parameters and returns the call's result or re-raises
    its exception.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(tuple(test.callspec.params.values()) for test in tests)
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        futures = {case: pool.submit(func, *case) for case in cases}
    return lambda *case: futures[case].result()

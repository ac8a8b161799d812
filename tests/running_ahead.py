"""Run slow parametrized test cases concurrently, since a single Spark job on small tables leaves most cores idle."""

import contextlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


@contextlib.contextmanager
def run_ahead(
    request: pytest.FixtureRequest, work: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``work`` to a thread pool for each selected test that uses the requesting fixture.

    Each call receives the test's parameters as keyword arguments. Yields the futures keyed by test name.
    """
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    executor = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            case.name: executor.submit(work, **case.callspec.params) for case in cases
        }
    finally:
        executor.shutdown(cancel_futures=True)

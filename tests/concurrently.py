"""Run parametrized test cases concurrently, since each needs only one core on tiny tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

_MAX_WORKERS = 6


def submit_selected_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[pytest.Item, Future]]:
    """Submit `check` with the parameters of each selected test that uses the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        yield {test: pool.submit(check, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)

"""Run parametrized test cases concurrently, since their Spark jobs are small and spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., object], *param_names: str
) -> Iterator[dict]:
    """Submit ``run_case`` for each selected case using the calling fixture; yield futures keyed by parameter values."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in param_names) for item in test_items
    )
    pool = ThreadPoolExecutor(4)
    futures: dict[tuple, Future] = {
        case: pool.submit(run_case, *case) for case in cases
    }
    yield futures
    pool.shutdown(cancel_futures=True)

"""Run the cases of a parametrised test concurrently.

A job on a few hundred rows is dominated by single-threaded query planning, so several can run in
parallel on one machine.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[tuple, Future]:
    """Call `run_case` with the parameters of each selected test that uses the requesting fixture.

    Return futures keyed by those parameters. Exceptions are raised when a test reads its result.
    """
    selected_params = [
        tuple(test.callspec.params.values())
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {params: pool.submit(run_case, *params) for params in selected_params}

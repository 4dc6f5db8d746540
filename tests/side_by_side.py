"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor


def run_cases_concurrently(
    request, param_name: str, run_case: Callable
) -> Iterator[Callable]:
    """Submit all selected cases that use the fixture; yield a function to await a case's result."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    selected = [test.callspec.params[param_name] for test in tests]
    unique_cases = [case for i, case in enumerate(selected) if case not in selected[:i]]
    pool = ThreadPoolExecutor(6)
    futures = [pool.submit(run_case, case) for case in unique_cases]
    yield lambda case: futures[unique_cases.index(case)].result()
    pool.shutdown(cancel_futures=True)

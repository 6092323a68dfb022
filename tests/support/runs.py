"""Run jobs concurrently, since a single job on small tables leaves most cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor


def run_all(func: Callable, items: Iterable) -> dict[object, Future]:
    """Run `func` on each item and return the completed futures. `result()` re-raises errors."""
    with ThreadPoolExecutor(4) as pool:
        return {item: pool.submit(func, item) for item in items}

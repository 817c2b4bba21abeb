"""Submitting independent Spark jobs together.

A job that writes several independent tables (three aggregates, four views,
four exports) submits the writes from separate threads; Spark schedules their
tasks side by side, so small writes do not wait for each other and the
cluster stays busy. Results come back in submission order and the first
failure is raised.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(tasks: list[Callable[[], T]], max_parallel: int = 8) -> list[T]:
    """Run the callables concurrently and return their results in order."""
    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [future.result() for future in futures]

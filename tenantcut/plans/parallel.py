"""Submitting independent Spark jobs at once.

Spark runs jobs from several driver threads side by side, so many small
tables share the cluster instead of each waiting for the previous job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Jobs in flight at once.
PARALLEL_JOBS = 8


def run_all(tasks: Iterable[Callable[[], T]], parallel: int | None = None) -> list[T]:
    """Run the tasks, up to ``parallel`` at a time; results in task order, first error re-raised."""
    tasks = list(tasks)
    parallel = PARALLEL_JOBS if parallel is None else parallel
    if parallel <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]

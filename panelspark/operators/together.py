"""Concurrent submission of independent Spark jobs to improve cluster utilization."""

from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import copy_context
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], object]]
) -> list:
    """Run each task in its own thread and return the results. If one fails, the rest still finish."""
    tasks = list(tasks)
    with ThreadPoolExecutor(len(tasks)) as pool:
        # Copy the context so that worker threads write their tables to the caller's scratch space.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


class SharedResources:
    """Reference-counted resources, such as cached tables, opened on first use and closed after last.

    A resource may depend on another.
    """

    def __init__(self):
        self._lock = RLock()
        self._open = {}
        self._users = Counter()

    @contextmanager
    def use(
        self, key: Hashable, factory: Callable[[], AbstractContextManager]
    ) -> Iterator:
        """Yield the resource for ``key``, opening it with ``factory`` unless it is already open."""
        with self._lock:
            if not self._users[key]:
                exit_stack = ExitStack()
                self._open[key] = exit_stack.enter_context(factory()), exit_stack
            self._users[key] += 1
        try:
            yield self._open[key][0]
        finally:
            with self._lock:
                self._users[key] -= 1
                if not self._users[key]:
                    self._open.pop(key)[1].close()

"""Tests for concurrent execution and shared resources."""

from contextlib import contextmanager
from threading import Barrier

import pytest

from panelspark.operators.together import SharedResources, run_concurrently


def test_shared_resource_is_opened_once_and_closed_on_last_release(spark):
    @contextmanager
    def open_resource():
        events.append("open")
        yield len(events)
        events.append("close")

    def use_resource():
        with resources.use("key", open_resource) as value:
            barrier.wait(timeout=30)
            return value

    resources = SharedResources()
    barrier = Barrier(3)
    events = []
    assert run_concurrently(spark, [use_resource] * 3) == [1, 1, 1]
    assert events == ["open", "close"]


def test_failed_task_does_not_cancel_other_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]

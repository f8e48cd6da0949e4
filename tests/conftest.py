"""Shared fixtures: a local Spark session and the sample tables."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from panelspark.operators.series import MIN_SLICED_ROWS_SETTING
from panelspark.session import build_session
from tests.builders import write_edge_case_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            # Jobs must handle skewed keys without relying on the recommended session config.
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g"
            ),
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at the smallest scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sample tables with a skewed key and edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(sample_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                exit_stack.callback(spark.conf.unset, key)
            else:
                exit_stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)

    with ExitStack() as exit_stack:
        yield override_conf


@pytest.fixture
def sliced(settings: Callable[[dict[str, str]], None]) -> None:
    """Lower the slicing threshold so that even small entities are split across tasks."""
    settings({MIN_SLICED_ROWS_SETTING: "1"})

"""Test helpers for comparing results and running the reference SQL definitions."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.definitions import get_sql_definitions
from panelspark.ml.logistic import Logistic
from panelspark.ml.stacking import BASE_LEARNERS
from panelspark.ml.trees import Boosting, Forest

# Learners with few iterations, for tests of the surrounding code rather than the learners.
FAST_LEARNERS = {
    **BASE_LEARNERS,
    "logistic": Logistic(max_iterations=5),
    "forest": Forest(20, 3),
    "boosted": Boosting(2, 3, 0.5),
}


def make_arrow_table(records: Sequence[dict], schema: str) -> pa.Table:
    """Build an Arrow table from records and a Spark DDL schema. Missing fields become null."""
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    column_names = StructType.fromDDL(schema).names
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(records, schema))


def run_sql(sql: str, data_dir: str | Path, **table_overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``; ``table_overrides`` replace them by name."""
    # Use one thread, because DuckDB 2.0 can fail an internal assertion when threads share a CTE.
    with duckdb.connect(config={"threads": "1"}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in table_overrides:
                file_pattern = path / "*" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).to_view(path.stem)
        for name, table in table_overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(
    name: str, data_dir: str | Path, **table_overrides: pa.Table
) -> pa.Table:
    """Run the named reference SQL definition and return its result."""
    return run_sql(get_sql_definitions()[name], data_dir, **table_overrides)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return each column's name and type, omitting the time zone from timestamp types."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_row_sort_key)
        for rows in (collect_rows(actual), map(tuple, expected))
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row and not (
            len(row) == len(expected_row) and all(map(_is_close, row, expected_row))
        ):
            assert row == expected_row
    assert len(actual_rows) == len(expected_rows)


def assert_table_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""
    actual_table = actual.toArrow()
    assert get_column_types(actual_table) == get_column_types(expected)
    assert_rows_equal(actual_table, collect_rows(expected))


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``, including those started by its threads."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _is_close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, int | float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second

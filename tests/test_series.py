"""Tests that sliced series match plain window functions regardless of slice boundaries."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from panelspark.operators.series import Series, Shift
from panelspark.sources.workspace import materialize
from tests.helpers import assert_table_equal

SHIFTS = {
    "back1": Shift("value", 1),
    "back4": Shift("value", 4, -1.0),
    "on2": Shift("value", -2),
}


def make_reference_window():
    return Window.partitionBy("entity").orderBy("period", "id")


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data with missing values: half the rows share a hot key, a third have a null key."""
    rng = np.random.default_rng(0)
    columns = {
        "entity": rng.choice(
            np.array(["hot"] * 9 + [None] * 6 + ["a", "b", "c"]), 3000
        ),
        "period": pa.array(rng.integers(0, 4, 3000), mask=rng.random(3000) < 0.1),
        "id": rng.permutation(3000),
        "value": pa.array(rng.random(3000), mask=rng.random(3000) < 0.2),
    }
    return materialize(spark.createDataFrame(pa.table(columns)), "series")


@pytest.fixture(
    params=["4", "64"], ids=["sparse sample", "margins as short as the lags"]
)
def series(request, rows, sliced, settings):
    settings({"spark.sql.shuffle.partitions": request.param})
    series = Series.of(rows, ["entity"], ["period", "id"])
    assert series.marks
    return series


def test_shifts_cross_slice_boundaries(rows, series):
    expected_df = rows.withColumns(
        {
            name: lag(*shift).over(make_reference_window())
            for name, shift in SHIFTS.items()
        }
    )
    assert_table_equal(series.shift(rows, SHIFTS), expected_df.toArrow())


def test_running_totals_and_row_numbers_continue_across_slices(rows, series):
    actual_df = series.number_rows(series.running_total(rows, "sum", col("id")), "n")
    row_number = F.row_number().over(make_reference_window())
    expected_df = rows.withColumns(
        {"sum": F.sum("id").over(make_reference_window()), "n": row_number.cast("long")}
    )
    assert_table_equal(actual_df, expected_df.toArrow())


@pytest.mark.usefixtures("sliced")
def test_slice_size_is_bounded_for_skewed_keys(rows):
    series = Series.of(rows, ["entity"], ["period", "id"])
    slice_sizes_df = series.with_slices(rows).groupBy("entity", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 3000 / 8


def test_small_entities_are_not_sliced(rows):
    assert not Series.of(rows, ["entity"], ["period", "id"]).marks


def test_global_row_numbering_uses_slices(rows):
    global_series = Series.of(rows, [], ["id"])
    assert global_series.marks
    assert global_series.number_rows(rows, "n").filter("n <> id + 1").isEmpty()


def test_shift_handles_empty_input(rows):
    empty_df = rows.limit(0)
    assert Series.of(empty_df, ["entity"], ["id"]).shift(empty_df, SHIFTS).isEmpty()


def test_shift_beyond_max_offset_raises(rows):
    with pytest.raises(ValueError, match="at most 2 rows"):
        Series.of(rows, ["entity"], ["id"], reach=2).shift(rows, SHIFTS)

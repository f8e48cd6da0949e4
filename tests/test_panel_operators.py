"""Tests for calendar completion, imputation and missing column handling."""

import pytest
from pyspark.sql import functions as F

from panelspark.operators import columns
from panelspark.operators.calendar import Period, complete_calendar, flag_events
from panelspark.operators.imputation import (
    fill_from_nearest,
    impute_monthly_measures,
    with_imputed_lags,
)
from panelspark.operators.series import Series
from tests.helpers import assert_rows_equal, make_df

MONTHLY_SCHEMA = "site string, year int, month int, x double"


def make_monthly_df(spark, **values_by_site):
    rows = [
        (site, 2020, month, x)
        for site, xs in values_by_site.items()
        for month, x in enumerate(xs, start=1)
    ]
    return make_df(spark, rows, MONTHLY_SCHEMA)


def values(df, column):
    return [row[column] for row in df.orderBy("site", "year", "month").collect()]


def test_complete_calendar_keeps_entities_with_no_rows_in_period(spark):
    df = make_df(spark, [("a", 2020, 2, 5.0), ("b", 2016, 1, 7.0)], MONTHLY_SCHEMA)
    calendar_df = complete_calendar(
        df, ["site"], Period(2020, 2021), {"top": F.max("x")}
    )
    assert values(calendar_df, "x") == [None, 5.0] + [None] * 46
    assert values(calendar_df, "top") == [5.0] * 24 + [7.0] * 24


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Period(2022, 2017)


def test_event_flags_cross_year_boundaries_without_duplicating_rows(spark):
    df = make_df(
        spark,
        [("a", 2020, 1, 0.0), ("a", 2019, 11, 0.0), ("a", 2019, 13, 0.0)],
        MONTHLY_SCHEMA,
    )
    events_df = make_df(
        spark, [("a", 2019, 12, 1.0), ("a", 2019, 12, 2.0)], MONTHLY_SCHEMA
    )
    flagged_df = flag_events(
        df, events_df, ["site"], {"now": 0, "after": 1, "before": -1}
    )
    expected = [(1, 0, 1, 0), (11, 0, 0, 1), (13, 0, 0, 0)]
    assert_rows_equal(flagged_df.select("month", "now", "after", "before"), expected)


def test_each_imputation_step_uses_previously_imputed_values(spark):
    df = make_monthly_df(spark, a=[None, 10.0, None, None, None, 40.0], b=[None])
    imputed_df = impute_monthly_measures(df, ["site"], ["x"])
    assert values(imputed_df, "x") == [10.0, 10.0, 10.0, 22.0, 40.0, 40.0, 22.0]
    expected_sources = "neighbour observed neighbour site neighbour observed global"
    assert values(imputed_df, "x_source") == expected_sources.split()


def test_all_null_measure_stays_null(spark):
    df = make_monthly_df(spark, a=[None, None])
    imputed_df = impute_monthly_measures(df, ["site"], ["x"])
    assert_rows_equal(imputed_df.select("x", "x_source"), [(None, "none")] * 2)
    lagged_df = with_imputed_lags(df, Series(("site",), ("month",)), ["x"], [1])
    assert values(lagged_df, "x_lag1") == [None, None]


def test_initial_lags_are_imputed_with_lag_column_mean(spark):
    df = make_monthly_df(spark, a=[10.0, 20.0, 60.0], b=[None, None], c=[90.0])
    lagged_df = with_imputed_lags(df, Series(("site",), ("month",)), ["x"], [1, 2])
    assert values(lagged_df, "x_lag1") == [15.0, 10.0, 20.0, 45.0, 45.0, 27.0]
    assert values(lagged_df, "x_lag2") == [10.0] * 6


def test_nearest_fill_matches_iterative_neighbour_fill(spark):
    initial = [None, None, 1.0, None, None, None, 8.0, None, None, 2.0, None, None]
    expected = list(initial)
    distances = [0] * len(initial)
    step = 0
    while None in expected:
        previous, step = list(expected), step + 1
        for i, value in enumerate(previous):
            neighbours = [v for v in previous[max(i - 1, 0) : i + 2] if v is not None]
            if value is None and neighbours:
                expected[i], distances[i] = sum(neighbours) / len(neighbours), step

    imputed_df = fill_from_nearest(
        make_monthly_df(spark, a=initial, b=[None]), ["site"], "x"
    )
    assert values(imputed_df, "x") == [*expected, None]
    assert values(imputed_df, "distance") == [*distances, None]


def test_missing_columns_are_skipped_added_or_reported(spark):
    df = make_df(spark, [(None, 1)], "a int, b int")
    assert columns.first_present_column(df, ["z", "b", "a"], "input") == "b"
    assert_rows_equal(columns.ensure_flags(df, ["a", "b", "z"]), [(0, 1, 0)])
    with pytest.raises(columns.MissingColumnError, match=r"input: .*\['z'\]"):
        columns.require_columns(df, ["a", "z"], "input")

"""Tests for the preparation jobs: worked examples and input validation."""

from math import inf

import pytest
from pyspark.sql.functions import lit

from panelspark.jobs import JOBS
from panelspark.operators.calendar import Period
from panelspark.operators.columns import MissingColumnError
from panelspark.plans.models.matrix import build_feature_matrix
from panelspark.plans.preparation.cyclones import normalize_storms, validate_storms
from panelspark.plans.preparation.doses import build_dose_panel, validate_report_dates
from panelspark.plans.preparation.merge import merge_sources
from panelspark.plans.preparation.weather import build_monthly_weather
from panelspark.sources.quarantine import InvalidRowsError
from panelspark.study import LABEL
from tests.builders import load
from tests.helpers import assert_rows_equal, make_df

REPORTS_SCHEMA = "report_id bigint, province string, year int, mes string, rota1 double, rota2 double"
READINGS_SCHEMA = "province string, year int, week int, tmin double, tmax double, tp double, rh double"
EVENTS_SCHEMA = "province string, year int, month string"


def test_finite_rate_after_infinite_rate_is_labelled_as_drop(spark):
    doses = [(0.0, 1.0), (100.0, 1.0), (100.0, 50.0), (1.0, 50.0), (1.0, None)]
    reports_df = make_df(
        spark,
        [(n, "a", 2020, "Jan", *pair) for n, pair in enumerate(doses)],
        REPORTS_SCHEMA,
    )
    panel_df = build_dose_panel(reports_df.withColumn("unknown", lit("kept")))
    actual_df = panel_df.select(
        "report_id", "rota2", "completion_rate", LABEL, "rota_data_missing"
    )
    expected = [
        (0, 1.0, None, 0, 0),
        (1, 1.0, None, 0, 0),
        (2, 50.0, inf, 0, 0),
        (3, 50.0, 0.5, 1, 0),
        (4, 0.0, None, 0, 1),
    ]
    assert_rows_equal(actual_df, expected)
    assert panel_df.columns[-1] == "unknown"


def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    dates = [(2020, "Jan"), (20, "Jan"), (2020, "jan"), (None, None)]
    reports_df = make_df(
        spark,
        [(n, "a", *date, 1.0, 1.0) for n, date in enumerate(dates)],
        REPORTS_SCHEMA,
    )
    validate_report_dates(reports_df, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/dose_reports")
    assert_rows_equal(
        rejected_df.select("report_id", "reason"),
        [(1, "year"), (2, "period"), (3, "year")],
    )
    with pytest.raises(InvalidRowsError, match="dose_reports"):
        validate_report_dates(reports_df, str(tmp_path), strict=True)
    with pytest.raises(InvalidRowsError, match="cyclone_events"):
        validate_storms(
            make_df(spark, [("a", 2020, "13")], EVENTS_SCHEMA),
            [],
            str(tmp_path),
            strict=True,
        )


def test_missing_required_columns_raise(spark):
    with pytest.raises(MissingColumnError, match="rota2"):
        build_dose_panel(make_df(spark, [], REPORTS_SCHEMA).drop("rota2"))
    with pytest.raises(MissingColumnError, match="week"):
        build_monthly_weather(make_df(spark, [], READINGS_SCHEMA).drop("week"))
    with pytest.raises(MissingColumnError, match="affected_areas"):
        normalize_storms(make_df(spark, [], EVENTS_SCHEMA).drop("province"), [])
    with pytest.raises(MissingColumnError, match=LABEL):
        build_feature_matrix(make_df(spark, [], f"{EVENTS_SCHEMA}, seq int"))


def test_join_fans_out_reports_when_normalized_names_collide(spark):
    reports = [(7, "Sul", 2020, "Jan", 1.0, 1.0), (3, "SUL ", 2020, "Jan", 1.0, 1.0)]
    readings = [
        ("súl", 2020, 1, 1.0, 3.0, 20.0, 5.0),
        ("sul", 2020, 1, 1.0, 3.0, None, 5.0),
    ]
    merged_df = merge_sources(
        build_dose_panel(make_df(spark, reports, REPORTS_SCHEMA)),
        build_monthly_weather(make_df(spark, readings, READINGS_SCHEMA)),
        normalize_storms(
            make_df(
                spark, [("sul", 2020, "1")] * 2 + [("Alto", 2016, "Jan")], EVENTS_SCHEMA
            ),
            [],
        ),
        aliases=[],
        period=Period(2020, 2020),
    )
    assert merged_df.count() == 4 + 11 + 12
    jan_feb_df = merged_df.filter("province = 'sul' AND month <= 2")
    actual_df = jan_feb_df.select(
        "month", "seq", "report_id", "tp", "cyclone_exposure", "cyclone_lag4"
    )
    january_rows = [(1, 1, 3, 0.0), (1, 2, 3, 20.0), (1, 3, 7, 0.0), (1, 4, 7, 20.0)]
    assert_rows_equal(
        actual_df, [(*row, 1, 0) for row in january_rows] + [(2, 1, None, None, 0, 1)]
    )

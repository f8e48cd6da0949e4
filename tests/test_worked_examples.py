"""Tests that check jobs on small synthetic inputs against hand-computed results."""

import itertools
from datetime import date

import pytest

from panelspark.functions.dates import MONTH_ABBREVIATIONS
from panelspark.jobs import JOBS
from panelspark.operators.near_names import fuzzy_match_names
from panelspark.sources.tables import SCHEMAS
from tests.builders import make_timestamp, append_input_file
from tests.helpers import make_arrow_table, assert_rows_equal, make_df, collect_rows

FILES_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, content string"


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that treats omitted values as null and omitted tables as empty."""

    def run_job(job_name, **tables):
        for name, schema in (SCHEMAS | {"cyclone_files": FILES_SCHEMA}).items():
            append_input_file(
                tmp_path, name, make_arrow_table(tables.get(name, []), schema)
            )
        return JOBS[job_name](spark, str(tmp_path))

    return run_job


def make_reports(second_doses, district=1, province="Sul", **overrides):
    """Build a district's monthly reports for 2020, defaulting to 100 first doses each."""
    return [
        {
            "report_id": 100 * district + month,
            "province": province,
            "district_id": district,
            "year": 2020,
            "mes": MONTH_ABBREVIATIONS[month - 1],
            "rota1": 100,
            "rota2": doses,
            "received_at": make_timestamp(31 * month),
        }
        | overrides
        for month, doses in second_doses.items()
    ]


def make_storms(*months, **overrides):
    return [
        {"affected_areas": "SUL", "year": 2020, "month": str(m)} | overrides
        for m in months
    ]


def test_recovery_time_includes_months_with_missing_rate(run):
    reports = make_reports(
        {1: 0, 2: 0, 3: 80, 4: 40, 6: 79, 8: 80, 9: 80, 10: 60, 11: 30}
    )
    actual = run("drop_recovery", dose_reports=reports, cyclone_events=make_storms(4))
    unrecovered_row = (1, 2020, 11, "sul", 0.6, 0.3, None, 0)
    assert_rows_equal(actual, [(1, 2020, 4, "sul", 0.8, 0.4, 4, 1), unrecovered_row])


def test_gaps_are_detected_only_between_reports(run):
    reports = make_reports({2: 1, 6: None, 7: 1, 9: 1})
    actual = run(
        "reporting_gaps",
        dose_reports=reports,
        cyclone_events=make_storms(1, 3, 3, 5, 6),
    )
    march, may, august = (date(2020, month, 1) for month in (3, 5, 8))
    assert_rows_equal(
        actual, [(1, march, may, "sul", 3, 2), (1, august, august, "sul", 1, 0)]
    )


def test_storm_impact_counts_districts_reporting_before_and_during_storm(run):
    reports = (
        make_reports({2: 60, 3: 30})
        + make_reports({2: 40, 3: 45}, 2)
        + make_reports({3: 99}, 3)
    )
    reports += make_reports({2: 5, 3: 5}, 4, "Norte")
    events = make_storms(3, 3, event_name="Ada", speed_wind_max_kmh=120) + make_storms(
        9, event_name="Bo"
    )
    actual = run("storm_impact", dose_reports=reports, cyclone_events=events)
    no_reports_row = ("Bo", 2020, 9, 1, None, 0, 0.0, 0.0, None)
    assert_rows_equal(
        actual, [("Ada", 2020, 3, 1, 120, 2, 100.0, 75.0, -0.25), no_reports_row]
    )


def test_rollup_rate_is_ratio_of_sums(run):
    reports = make_reports({1: 0, 2: 0, 3: 80, 4: 40}) + make_reports(
        {1: 0, 3: 30}, 2, "Norte", rota1=50
    )
    totals = {"sul": (2, 1, 1, 200.0, 120.0, 0.6), "norte": (1, 1, 0, 50.0, 30.0, 0.6)}
    totals[""] = (3, 2, 1, 250.0, 150.0, 0.6)
    expected = [
        (name, year, *sums) for name, sums in totals.items() for year in (2020, 0)
    ]
    assert_rows_equal(run("annual_completion_rollup", dose_reports=reports), expected)


def test_outlier_detection_ignores_superseded_reports(run):
    reports = make_reports({1: 10, 2: 12, 3: 120, 4: 11, 5: 900})
    reports += make_reports({5: 13}, report_id=999, received_at=make_timestamp(400))
    actual = run("dose_outliers", dose_reports=reports)
    assert_rows_equal(actual, [(1, 2020, 3, "sul", 103, "rota2", 120.0, 12.0, 10.0)])


def test_delay_is_measured_from_month_end_to_first_report(run):
    arrival_days = {1: 32, 2: 34, 3: 90}
    reports = [
        make_reports({1: 1}, n, received_at=make_timestamp(day))[0]
        for n, day in arrival_days.items()
    ]
    reports += make_reports(
        {1: 1}, report_id=999, received_at=make_timestamp(300)
    ) + make_reports({2: 1})
    actual = run("report_delays", dose_reports=reports, cyclone_events=make_storms(1))
    assert_rows_equal(
        actual, [(2020, 1, 3, 100 / 3, 22.0, 4.0), (2020, 0, 1, 0.0, 3.0, 3.0)]
    )


def test_late_data_confirms_withdraws_or_reveals_drop_labels(run):
    # The cutoff for April is 31 May, day 151.
    drop = {1: 0, 2: 0, 3: 80, 4: 40}
    steady = {1: 0, 2: 0, 3: 80}
    reports = (
        make_reports(drop)
        + make_reports(drop, 2)
        + make_reports(steady, 3)
        + make_reports(drop, 4)
    )
    reports += make_reports({4: 40}, 3, received_at=make_timestamp(151.001))
    corrections = [
        make_reports(
            {4: 80},
            district,
            correction_id=district,
            withdrawn=False,
            issued_at=make_timestamp(day),
        )[0]
        for district, day in ((2, 152), (2, 152), (4, 151))
    ]
    expected = [
        (1, 2020, 4, "confirmed", 0.4, -0.5, 0.4, -0.5),
        (2, 2020, 4, "withdrawn", 0.4, -0.5, 0.8, 0.0),
        (3, 2020, 4, "revealed", None, None, 0.4, -0.5),
    ]
    assert_rows_equal(
        run("drop_label_revisions", dose_reports=reports, dose_corrections=corrections),
        expected,
    )


def test_duplicate_week_is_reported_as_excess_rainfall(run):
    week = {
        "province": "Sul",
        "year": 2020,
        "week": 1,
        "tmin": 9,
        "tmax": 20,
        "tp": 5,
        "rh": 50,
    }
    readings = [week, week | {"tp": 7, "tmin": 21}, week | {"week": 2, "rh": 101}]
    readings.append(week | {"week": 6})
    actual = run("weather_reading_faults", weather_weeks=readings)
    assert_rows_equal(actual, [("sul", 2020, 1, 3, 1, 1, 0, 1, 5.0)])


def test_imputation_methods_are_evaluated_on_same_months(run):
    rainfall = {(2020, 2): 10, (2020, 6): 20, (2021, 2): 12, (2021, 6): 22}
    readings = [
        {"province": "a", "year": y, "week": w, "tp": tp}
        for (y, w), tp in rainfall.items()
    ]
    actual = run("imputation_backtest", weather_weeks=readings).drop("rms_error")
    errors = {"neighbours": 10.0, "season": 2.0, "province": 20 / 3}
    assert_rows_equal(
        actual, [("tp", method, 4, error) for method, error in errors.items()]
    )


def scores(*pairs):
    return [
        {"run_name": "r", "year": 2020, "actual": label, "proba": proba}
        for label, proba in pairs
    ]


def test_calibration_groups_scores_into_bins(run):
    actual = run(
        "score_calibration", score_log=scores((0, 0.0), (1, 0.9), (0, 1.0), (None, 0.5))
    )
    assert_rows_equal(
        actual, [("r", 0, 1, 0.0, 0.0, 0.0), ("r", 9, 2, 0.95, 0.5, 0.505)]
    )


def test_approx_roc_auc_gives_ties_half_weight(run):
    score_log = scores((0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9))
    (actual,) = collect_rows(run("approx_roc_auc", score_log=score_log))
    assert actual == ("r", 2020, 2, 2, pytest.approx(0.875, abs=0.005))


def test_infers_column_types_of_cyclone_csv(run):
    files = [{"file_id": 1, "content": 'a,b,,d\n1,-2.5,,"3 "\n-4,7\n'}]
    files.append({"file_id": 2, "content": ""})
    columns = [
        ("a", "integer", 0),
        ("b", "float", 0),
        (None, "empty", 2),
        ("d", "text", 1),
    ]
    expected = [
        (1, n, header, dtype, 2, nulls)
        for n, (header, dtype, nulls) in enumerate(columns, 1)
    ]
    assert_rows_equal(run("csv_column_types", cyclone_files=files), expected)


def test_rare_names_are_matched_to_closest_frequent_name(run):
    name_counts = {"Cid. Alta": 20, "marva": 30, "Márvo": 10}
    name_counts |= {"cid. altx": 2, "MARV": 1, "marvas": 4, "zz": 1}
    events = [
        {"affected_areas": name}
        for name, count in name_counts.items()
        for _ in range(count)
    ]
    aliases = [{"rule_id": 1, "old_text": "cid. alta", "new_text": "alta city"}]
    actual = run(
        "province_alias_candidates", cyclone_events=events, province_aliases=aliases
    )
    assert_rows_equal(
        actual,
        [("cid. altx", 2, "alta city", 20, 1, 1), ("marv", 1, "marva", 30, 1, 2)],
    )


def test_fuzzy_match_names_agrees_with_brute_force_cross_join(spark):
    affixes = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product("a🙂", repeat=size)
    ]
    stem = "abcdefghij" * 3
    names = [
        (name,)
        for affix in affixes
        for name in (affix, affix + stem, stem + affix, affix + stem * 2)
    ]
    left, right = (make_df(spark, names, f"{side} string").distinct() for side in "ab")
    expected = left.join(right).selectExpr("*", "levenshtein(a, b) AS distance")
    assert_rows_equal(
        fuzzy_match_names(left, right, 2),
        collect_rows(expected.filter("distance <= 2")),
    )


def make_humidity_readings(humidity_by_month, province="Sul"):
    """Build one reading for the first week of each given month (January to May 2020)."""
    first_weeks = {1: 1, 2: 5, 3: 9, 4: 14, 5: 18}
    base_row = {"province": province, "year": 2020, "received_at": make_timestamp(0)}
    return [
        base_row | {"week": first_weeks[month], "rh": value}
        for month, value in humidity_by_month.items()
    ]


def test_weather_imputation_fallbacks_include_previously_imputed_values(run):
    readings = make_humidity_readings({1: 10, 3: 40, 4: 70}) + make_humidity_readings(
        {1: 50}, "Centro"
    )
    reports = make_reports({1: 1}, province="Norte")
    imputed_df = run("imputed_weather", weather_weeks=readings, dose_reports=reports)
    actual = {row[:3]: row for row in imputed_df.collect()}
    expected = {
        ("sul", 2019, 12): (10, "neighbour"),
        ("sul", 2020, 2): (25, "neighbour"),
        ("sul", 2020, 3): (40, "observed"),
        ("sul", 2020, 6): (37.5, "province"),
        ("norte", 2020, 1): (43.75, "global"),
    }
    assert {
        key: (actual[key].rh, actual[key].rh_source) for key in expected
    } == expected
    assert (actual["sul", 2020, 1].tp, actual["sul", 2020, 1].tp_source) == (
        0,
        "observed",
    )
    assert [row.temperature_avg_source for row in actual.values()] == ["none"] * 3 * 72


def test_long_gap_is_imputed_from_both_ends(run):
    imputed_df = run(
        "iterative_neighbour_fill", weather_weeks=make_humidity_readings({1: 10, 5: 50})
    )
    actual = imputed_df.filter(
        "measure = 'rh' AND year * 100 + month IN (202002, 202003, 202212)"
    )
    expected = [(2, 10.0, 1), (3, 30.0, 2), (12, 50.0, 31)]
    assert_rows_equal(actual.select("month", "value", "fill_round"), expected)


def test_drop_after_missing_month_is_flagged_by_row_lag_but_not_calendar_lag(run):
    actual = run(
        "lag_label_agreement",
        dose_reports=make_reports({1: 0, 2: 0, 3: 80, 4: 40, 6: 20}),
    )
    assert_rows_equal(actual, [("sul", 5, 1, 1, 0, 3, 0.8)])


def test_panel_profile_includes_calendar_rows(run):
    reports = make_reports({1: 0, 2: 0, 3: 80, 4: 40, 6: 20})
    readings = make_humidity_readings({1: 50}, "Norte")
    tables = {
        "dose_reports": reports,
        "weather_weeks": readings,
        "cyclone_events": make_storms(4),
    }
    actual = run("panel_profile", **tables)
    by_province = [("sul", 1, 72, 5, 2, 1, 1), ("norte", 1, 72, 0, 0, 0, 0)]
    assert_rows_equal(actual, [*by_province, ("", 2, 144, 5, 2, 1, 1)])


def test_province_completion_is_ratio_of_district_sums(run):
    reports = make_reports({1: 0, 2: 0, 3: 80, 4: 40}) + make_reports(
        {1: 0, 2: 0, 3: 100, 4: 100}, 2
    )
    actual = run(
        "province_month_completion", dose_reports=reports, cyclone_events=make_storms(4)
    )
    april_row = ("sul", 2020, 4, 2, 200.0, 140.0, 0.7, -2 / 9, 1, 1)
    assert_rows_equal(
        actual.filter("drop_flag = 1 OR cyclone_exposure = 1"), [april_row]
    )


def test_drop_cyclone_association_is_computed_per_lag(run):
    reports = make_reports({1: 0, 2: 0, 3: 80, 4: 40, 5: 40, 6: 40, 7: 40})
    actual = run(
        "drop_cyclone_association", dose_reports=reports, cyclone_events=make_storms(4)
    )
    expected = [(lag, 1, 3, 0.0, 33.33, -33.33, 0.0, 1.0) for lag in (1, 2, 3)]
    expected += [
        (0, 1, 3, 100.0, 0.0, 100.0, 0.444, 0.505),
        (4, 0, 4, None, 25.0, *[None] * 3),
    ]
    assert_rows_equal(actual, expected)


def test_correlation_pairs_rates_with_lagged_weather(run):
    reports = make_reports({1: 0, 2: 0, 3: 80, 4: 40, 5: 60})
    readings = make_humidity_readings({3: 90, 4: 50})
    actual = run(
        "weather_drop_correlation", dose_reports=reports, weather_weeks=readings
    )
    expected = [("rh", 1, 2, -1.0, 90.0, 50.0), ("rh", 2, 1, None, None, 90.0)]
    assert_rows_equal(actual.filter("measure = 'rh'"), expected)


def test_spelling_variants_are_counted_separately_and_normalized(run):
    actual = run(
        "province_spellings",
        dose_reports=make_reports({1: 1, 2: 1}, province=" Zambézia\t"),
        weather_weeks=make_humidity_readings({1: 1}, "Prov. Zambezia")
        + make_humidity_readings({1: 1}, " "),
        cyclone_events=make_storms(1, affected_areas="Prov. Zambezia"),
        province_aliases=[{"rule_id": 1, "old_text": "prov. ", "new_text": ""}],
    )
    normalized_rows = [
        (" Zambézia\t", "zambezia", 2, 0, 0),
        ("Prov. Zambezia", "zambezia", 0, 1, 1),
    ]
    assert_rows_equal(actual, [*normalized_rows, (" ", None, 0, 1, 0)])


def test_rejected_row_reports_first_failed_validation(run):
    reports = (
        make_reports({1: 1}, year=19, mes="Fev")
        + make_reports({2: 1}, mes="Fev")
        + make_reports({3: None})
    )
    other_tables = {
        "weather_weeks": make_humidity_readings({1: 1}, " "),
        "cyclone_events": make_storms(13),
    }
    expected = [
        ("dose", 101, "Sul", 19, "Fev", "year"),
        ("dose", 102, "Sul", 2020, "Fev", "period"),
        ("weather", None, " ", 2020, "1", "province"),
        ("cyclone", None, "SUL", 2020, "13", "period"),
    ]
    assert_rows_equal(
        run("rejected_rows", dose_reports=reports, **other_tables), expected
    )


def test_landfall_can_be_within_period_but_outside_reported_month(run):
    events = make_storms(
        6, period_of_occurring="27 June to 2 July 2020", landfall="7/1/2020"
    )
    events += make_storms(
        2, period_of_occurring="9 to 3 May 2020", landfall="2/30/2020"
    )
    actual = run("cyclone_date_check", cyclone_events=events * 2)
    dates = (date(2020, 7, 1), date(2020, 6, 27), date(2020, 7, 2))
    assert_rows_equal(
        actual.select(actual.columns[5:]), [(*dates, False, True), (None,) * 5]
    )


def make_logged_scores():
    folds = {(0, 0): [(1, 0.9), (0, 0.1)], (0, 1): [(1, 0.2)]}
    folds[1, 0] = [(1, 0.9), (0, 0.9), (0, 0.1), (0, 0.1)]
    return [
        {
            "run_name": "full",
            "repeat_no": repeat,
            "fold": fold,
            "actual": label,
            "proba": proba,
        }
        for (repeat, fold), fold_scores in folds.items()
        for label, proba in fold_scores
    ]


def test_metrics_are_averaged_over_folds_and_then_over_repeats(run):
    actual = run("cv_metric_comparison", score_log=make_logged_scores())
    means = {
        "accuracy": 0.625,
        "f1": 0.583,
        "roc_auc": 0.917,
        "recall": 0.75,
        "precision": 0.5,
    }
    assert_rows_equal(
        actual, [(metric, mean, *[None] * 4) for metric, mean in means.items()]
    )


def test_score_equal_to_threshold_is_classified_as_drop(run):
    curve_df = run("roc_curve_points", score_log=make_logged_scores()).filter(
        "cutoff_pct IN (20, 21, 91)"
    )
    expected = [
        (20, 3, 1, 0, 3, 1.0, 0.25, 0.75, 6 / 7),
        (91, 4, 0, 3, 0, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        curve_df.drop("run_name"),
        [*expected, (21, 3, 1, 1, 2, 2 / 3, 0.25, 2 / 3, 2 / 3)],
    )


def test_logged_contributions_are_ranked_by_magnitude_then_name(run):
    entries = [
        ("rh", -3.0),
        ("rh", 1.0),
        ("tp", 2.0),
        ("tp", None),
        (None, 9.0),
        ("dose", 0.5),
    ]
    contributions = [
        {"feature": feature, "amount": amount} for feature, amount in entries
    ]
    score_log = [{"run_name": "full", "contributions": contributions}]
    actual = run("logged_attribution_summary", score_log=score_log)
    expected = [("rh", 2, 2.0, 3.0, 0.5, 1), ("tp", 1, 2.0, 2.0, 1.0, 2)]
    assert_rows_equal(
        actual.drop("run_name"), [*expected, ("dose", 1, 0.5, 0.5, 1.0, 3)]
    )

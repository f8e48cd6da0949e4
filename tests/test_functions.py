"""Tests for column expressions on boundary values and edge cases."""

import unicodedata
from datetime import date, datetime
from math import inf, nan

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from panelspark.functions import dates, flags, names, numbers
from tests.builders import make_timestamp


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on input columns given as lists."""

    def apply(function, *columns):
        table = pa.table({f"c{index}": values for index, values in enumerate(columns)})
        result = function(*map(col, table.column_names))
        return spark.createDataFrame(table).select(result).toArrow()[0].to_pylist()

    return apply


def test_signed_ratio_follows_floating_point_division(evaluate):
    numerators = [1.0, -1.0, 1.0, 0.0, inf, 5.0, None, 1.0, 3.0]
    denominators = [0.0, 0.0, -0.0, 0.0, inf, inf, 0.0, None, 2.0]
    expected = [inf, -inf, -inf, None, None, 0.0, None, None, 1.5]
    assert evaluate(numbers.signed_ratio, numerators, denominators) == expected


def test_positive_ratio_requires_positive_denominator(evaluate):
    assert evaluate(numbers.positive_ratio, [1.0] * 3, [2.0, 0.0, -2.0]) == [
        0.5,
        None,
        None,
    ]


def test_finite_returns_null_for_nan_and_infinity(evaluate):
    assert evaluate(numbers.finite, [nan, inf, -inf, None, -2.0]) == [None] * 4 + [-2.0]


def test_percent_rounds_half_to_even(evaluate):
    actual = evaluate(lambda a, b: numbers.percent(a, b, 2), [1, 3, 1], [800, 800, 0])
    assert actual == [0.12, 0.38, None]


def test_plain_decimal_returns_null_for_other_formats(evaluate):
    texts = ["12", "-0.50", "1e3", " 1", "1\n", "1,5", "NaN", "١", ""]
    assert evaluate(numbers.plain_decimal, texts) == [12.0, -0.5] + [None] * 7


def test_whole_number_returns_null_for_fractional_or_out_of_range_values(evaluate):
    values = [2019.0, -(2.0**31), 2019.5, 2.0**31, nan, inf]
    assert evaluate(numbers.whole_number, values) == [2019, -(2**31)] + [None] * 4


def test_decrease_flag_uses_unrounded_change(evaluate):
    changes = [90 / 100 - 1, -0.10, -inf, None, 0.2]
    assert evaluate(lambda change: flags.decrease_flag(change, 10), changes) == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_month_parsing_requires_exact_match(evaluate):
    texts = [
        "Mar",
        "3",
        "03",
        "12",
        "mar",
        "Mar ",
        "13",
        "0",
        "003",
        "Jan,Feb",
        "",
        None,
    ]
    assert evaluate(dates.month_from_name, texts) == [3] + [None] * 11
    assert (
        evaluate(dates.month_from_name_or_number, texts) == [3, 3, 3, 12] + [None] * 8
    )


def test_week_monday_matches_strptime(evaluate):
    weeks = [(year, week) for year in range(2010, 2031) for week in range(54)]
    expected = [
        datetime.strptime(f"{year} {week} 1", "%Y %W %w").date() for year, week in weeks
    ]
    assert (
        evaluate(dates.week_monday, *(pa.array(c, pa.int32()) for c in zip(*weeks)))
        == expected
    )


def test_week_monday_returns_null_for_invalid_weeks(evaluate):
    years = [2017, 2017, 17, 2**31 - 1, None]
    weeks = [54, -1, 1, 2**31 - 1, 1]
    actual = evaluate(
        dates.week_monday, pa.array(years, pa.int32()), pa.array(weeks, pa.int32())
    )
    assert actual == [None] * 5


def test_slash_date_returns_null_for_invalid_dates(evaluate):
    texts = ["2/29/2020", "02/09/2019", "2/29/2019", "1/1/0000", "1/1/19", "x", None]
    assert (
        evaluate(dates.slash_date, texts)
        == [date(2020, 2, 29), date(2019, 2, 9)] + [None] * 5
    )


def test_date_range_start_inherits_missing_month_and_year_from_end(evaluate):
    cases = {
        "3 to 9 May 2018": [date(2018, 5, 3), date(2018, 5, 9)],
        "27 June to 2 July 2018": [date(2018, 6, 27), date(2018, 7, 2)],
        "30 December 2018 to 2 January 2019": [date(2018, 12, 30), date(2019, 1, 2)],
        "30 December to 2 January 2019": [None, None],
        "3 Mai to 9 May 2018": [None, None],
        "3 to 9 Jan 2018": [None, None],
    }
    actual = evaluate(lambda text: array(*dates.parse_date_range(text)), list(cases))
    assert actual == list(cases.values())


def test_utc_date_ignores_session_time_zone(evaluate, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    actual = evaluate(dates.utc_date, [make_timestamp(0.9), make_timestamp(-1e-11)])
    assert actual == [date(2020, 1, 1), date(2019, 12, 31)]


def test_canonicalize_name_normalizes_spelling_variants(evaluate):
    cases = {
        " Zambézia\t": "zambezia",
        "ZAMBE\u0301ZIA\u00a0": "zambezia",
        "Ｚambézia": "zambezia",
        "Cidade de Tavrelo": "tavrelo city",
        "TAVRELO PROVÍNCIA": "tavrelo province",
        "a  b,\nc": "a  b,\nc",
        "\u00a0 \t": None,
        "\u0301": None,
        None: None,
    }
    aliases = [
        ("cidade de tavrelo", "tavrelo city"),
        ("tavrelo cidade", "tavrelo city"),
    ]
    aliases.append(("tavrelo provincia", "tavrelo province"))
    actual = evaluate(lambda name: names.canonicalize_name(name, aliases), list(cases))
    assert actual == list(cases.values())


def test_large_alias_list_is_applied_literally_and_in_order(evaluate):
    aliases = [
        ("a.", "b$1"),
        *((f"unused {n}", "") for n in range(5000)),
        ("b$", "c"),
        ("c1", ""),
    ]
    actual = evaluate(
        lambda name: names.canonicalize_name(name, aliases), ["ax", "a.x a.", "a."]
    )
    assert actual == ["ax", "x ", None]


def test_fold_accents_matches_unicodedata(evaluate):
    assigned_chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    decomposed = [unicodedata.normalize("NFKD", text) for text in texts]
    combining_marks = {ord(c): None for c in assigned_chars if unicodedata.combining(c)}
    assert evaluate(names.fold_accents, texts) == [
        text.translate(combining_marks) for text in decomposed
    ]

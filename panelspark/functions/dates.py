"""Parse and validate manually entered years, months, weeks and dates.

Unparseable values become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    date_from_unix_date,
    find_in_set,
    floor,
    lit,
    make_date,
    next_day,
    nullif,
    pmod,
    regexp_extract,
    unix_seconds,
    when,
)

# English month names in calendar order; reports use the three-letter abbreviations.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]

_SLASH_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_DATE_RANGE_PATTERN = r"\A([0-9]{1,2})(?: ([A-Za-z]+)(?: ([0-9]{4}))?)? to ([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z"


def is_valid_year(year: Column) -> Column:
    """Return whether the year has four digits; false for null."""
    return year.isNotNull() & year.between(1000, 9999)


def is_valid_week(week: Column) -> Column:
    """Return whether the week is between 0 and 53 inclusive; false for null."""
    return week.isNotNull() & week.between(0, 53)


def month_from_name(text: Column) -> Column:
    """Parse an exact month abbreviation (``Jan`` to ``Dec``) into a month number."""
    return _position_in_list(MONTH_ABBREVIATIONS, text)


def month_from_name_or_number(text: Column) -> Column:
    """Parse an abbreviation (``Jan`` to ``Dec``) or one or two digits into a month number."""
    numeric_month = when(text.rlike(r"\A(0?[1-9]|1[0-2])\z"), text.try_cast("int"))
    return coalesce(month_from_name(text), numeric_month)


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month."""
    return make_date(year, month, lit(1))


def month_index() -> Column:
    """Combine the ``year`` and ``month`` columns into an index that increases by 1 each month."""
    return col("year").cast("long") * 12 + col("month") - 1


def split_month_index(index: Column) -> dict[str, Column]:
    """Convert a month index back into ``year`` and ``month`` columns."""
    return {
        "year": floor(index / 12).cast("int"),
        "month": (pmod(index, 12) + 1).cast("int"),
    }


def week_monday(year: Column, week: Column) -> Column:
    """Return the Monday of a week, where week 1 starts on the year's first Monday (not ISO weeks).

    Week 0 starts on the Monday on or before 1 January, and week 53 may start in the next year.
    """
    year_start = month_start(when(is_valid_year(year), year), lit(1))
    min_offset_days = when(week == 0, -6).when(is_valid_week(week), (week - 1) * 7)
    return next_day(date_add(year_start, min_offset_days - 1), "Mon")


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def slash_date(text: Column) -> Column:
    """Parse a date in month/day/year format, such as ``3/14/2019``."""
    month, day, year = (
        regexp_extract(text, _SLASH_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    return _try_make_date(year, month, day)


def parse_date_range(text: Column) -> tuple[Column, Column]:
    """The first and last day of a range such as ``3 to 9 May 2018`` or ``27 June to 2 July 2018``.

    The start borrows an omitted month or year from the end. Both are null unless they are real
    dates in the right order.
    """
    parts = [
        nullif(regexp_extract(text, _DATE_RANGE_PATTERN, group), lit(""))
        for group in range(1, 7)
    ]
    end_parts = parts[3:]
    start_parts = [coalesce(part, fallback) for part, fallback in zip(parts, end_parts)]
    start, end = (
        _try_make_date(year, _position_in_list(MONTH_NAMES, month), day)
        for day, month, year in (start_parts, end_parts)
    )
    return when(start <= end, start), when(start <= end, end)


def _position_in_list(names: list[str], text: Column) -> Column:
    return nullif(find_in_set(text, lit(",".join(names))), lit(0))


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    dash = lit("-")
    text = concat(year, dash, month.cast("string"), dash, day)
    return when(year != "0000", text.try_cast("date"))

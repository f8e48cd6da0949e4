"""Arithmetic that never raises, regardless of ANSI mode. Missing values are null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, nanvl, rint, try_divide, when

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INT_RANGE = (-(2**31), 2**31 - 1)


def finite(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def signed_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as floats: x/0 is a signed infinity; 0/0 and infinity/infinity are null."""
    quotient = when(denominator == 0, numerator * F.pow(denominator, -1)).otherwise(
        try_divide(numerator, denominator)
    )
    return nanvl(quotient, lit(None))


def positive_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, else null."""
    return when(denominator > 0, try_divide(numerator, denominator))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column, total: Column, places: int | None = None) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null.

    If ``places`` is given, round half to even to that many decimal places.
    """
    percentage = try_divide(part * 100.0, total)
    return percentage if places is None else bround(percentage, places)


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two values, or null if either is null."""
    return (low + high) / 2


def mean_ignoring_nulls(first: Column, second: Column) -> Column:
    """Return the mean of two values, or the non-null value if only one is null."""
    return coalesce(midpoint(first, second), first, second)


def plain_decimal(text: Column) -> Column:
    """Parse text such as ``12`` or ``-0.5`` as a double; exponents, spaces and words yield null."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(value: Column) -> Column:
    """Cast the value to int if it is integral and within the 32-bit range, else return null."""
    number = value.try_cast("double")
    return when(
        number.between(*_INT_RANGE) & (number == rint(number)), number.try_cast("int")
    )

"""Derive cyclone-exposed province-months from the manually maintained storm list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelspark.functions.dates import month_from_name_or_number
from panelspark.functions.names import Aliases
from panelspark.operators.columns import first_present_column, require_columns
from panelspark.plans.preparation.provinces import with_canonical_province
from panelspark.sources.quarantine import (
    invalid_key_reason,
    quarantine,
    filter_invalid_rows,
)
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import resolve_output_folder
from panelspark.study import PROVINCE_MONTH

# Candidate names for the storm list's province column, in order of preference.
AREA_COLUMNS = ("affected_areas", "province")


def storm_month() -> Column:
    """Parse a storm row's month, given as a name or a number, into a month number."""
    return month_from_name_or_number(col("month").cast("string"))


def storm_fault(province: Column | None = None) -> Column:
    """Return the reason a storm row is invalid, checking the canonical ``province`` if given."""
    return invalid_key_reason(col("year"), storm_month().isNotNull(), province)


def normalize_storms(events: DataFrame, aliases: Aliases) -> DataFrame:
    """Return valid storm rows with a canonical ``province`` and an integer year and month."""
    area_column = _resolve_area_column(events)
    valid_df = events.filter(storm_fault().isNull()).withColumns(
        {"year": col("year").cast("int"), "month": storm_month()}
    )
    return with_canonical_province(valid_df, aliases, source=area_column)


def validate_storms(
    events: DataFrame, aliases: Aliases, output_dir: str, strict: bool = False
) -> DataFrame:
    """Return normalized storms; quarantine rows with invalid dates, or raise if ``strict``."""
    storms = normalize_storms(events, aliases)
    quarantine(
        filter_invalid_rows(events, storm_fault()), output_dir, "cyclone_events", strict
    )
    return storms


def exposed_months(storms: DataFrame) -> DataFrame:
    """Deduplicate normalized storms by province-month and set ``cyclone_exposure`` to 1."""
    return (
        storms.select(*PROVINCE_MONTH).distinct().withColumn("cyclone_exposure", lit(1))
    )


def read_storms(spark: SparkSession, data_dir: str, aliases: Aliases) -> DataFrame:
    """Read and normalize the storm list, keeping duplicates."""
    return normalize_storms(read_table(spark, data_dir, "cyclone_events"), aliases)


def cyclone_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the province-months hit by a cyclone, quarantining rows with invalid dates."""
    folder = resolve_output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "cyclone_events", folder, strict)
    return exposed_months(
        validate_storms(events, read_aliases(spark, data_dir), folder, strict)
    )


def _resolve_area_column(events: DataFrame) -> str:
    require_columns(events, ("year", "month"), "storm list")
    return first_present_column(events, AREA_COLUMNS, "storm list")

"""Detect and quarantine invalid input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from panelspark.functions.dates import is_valid_year


class InvalidRowsError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


def invalid_key_reason(
    year: Column, has_period: Column, province: Column | None = None
) -> Column:
    """Return the first invalid key part (``year``, ``period`` or ``province``), or null if valid."""
    reason = when(~is_valid_year(year), "year").when(~has_period, "period")
    return reason if province is None else reason.when(province.isNull(), "province")


def filter_invalid_rows(df: DataFrame, reason: Column) -> DataFrame:
    """Return the rows where ``reason`` is not null, adding it as the ``reason`` column."""
    return df.withColumn("reason", reason).filter(col("reason").isNotNull())


def quarantine(
    rejected_df: DataFrame, output_dir: str, name: str, strict: bool = False
) -> None:
    """Write rejected rows to the table ``quarantine/<name>``; in strict mode, raise if there are any."""
    if strict and (sample_row := rejected_df.first()):
        raise InvalidRowsError(
            f"{name} has invalid rows, such as {sample_row.asDict()}"
        )
    rejected_df.write.mode("overwrite").parquet(quarantine_path(output_dir, name))


def quarantine_path(output_dir: str, name: str) -> str:
    """Return the path of an input's quarantine table."""
    return f"{output_dir}/quarantine/{name}"

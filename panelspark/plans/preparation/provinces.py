"""Helpers for the panel's entity key, ``province``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from panelspark.functions.names import Aliases, canonicalize_name
from panelspark.operators.series import Series
from panelspark.study import PANEL_ORDER


def with_canonical_province(
    df: DataFrame, aliases: Aliases, source: str = "province"
) -> DataFrame:
    """Set ``province`` to the canonical form of ``source`` and drop rows where it is null."""
    # The explode blocks predicate pushdown, which would copy this costly expression into the filter.
    canonical_name = explode(array(canonicalize_name(col(source), aliases)))
    canonical_df = df.withColumn("province", canonical_name)
    return canonical_df.filter(col("province").isNotNull())


def province_series(panel: DataFrame) -> Series:
    """Return a materialized merged panel or feature table's per-province series, in panel order."""
    return Series.of(panel, ["province"], PANEL_ORDER)

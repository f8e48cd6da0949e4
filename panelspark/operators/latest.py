"""Deduplication that keeps the latest record for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with a ``versions`` count.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle
    and streaming DataFrames are supported.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest_record = max_by(struct(*value_columns), struct(*order_by))
    latest_df = df.groupBy(*key).agg(
        latest_record.alias("_winner"), count("*").alias("versions")
    )
    return latest_df.select(*key, "_winner.*", "versions")

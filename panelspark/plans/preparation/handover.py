"""Intermediate CSV files passed between pipeline stages.

Each stage reads the files as is, so they may be edited or generated by other tools between stages.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources import filesystem
from panelspark.sources.foreign_csv import read_external_csv
from panelspark.study import CYCLONE_FEATURES, LAGGED_WEATHER

logger = logging.getLogger(__name__)

# DDL schema covering every column written by any stage.
STUDY_COLUMNS = ", ".join(
    [
        """province string, year int, month int, seq bigint, report_id bigint, district_id bigint,
        district string, month_start date, rota1 double, rota2 double, remark string,
        received_at timestamp, rota1_lag2 double, rota2_lag1 double, completion_rate double,
        completion_rate_pct_change double, vaccine_drop_flag int, rota_data_missing int, tp double,
        temperature_avg double, rh double, weather_data_missing int""",
        *(f"{name} int" for name in CYCLONE_FEATURES),
        *(f"{name} double" for name in LAGGED_WEATHER),
    ]
)


def has_stage_csv(spark: SparkSession, folder: str, stage: str) -> bool:
    """Return whether ``<stage>.csv`` exists in ``folder``, as a file or a directory."""
    return filesystem.exists(spark, f"{folder}/{stage}.csv")


def should_use_stage_csv(spark: SparkSession, folder: str, stage: str) -> bool:
    """Return whether a stage CSV exists to use instead of the raw tables, warning if it does."""
    if csv_exists := has_stage_csv(spark, folder, stage):
        logger.warning(
            "using %s/%s.csv instead of the raw tables; it may be stale", folder, stage
        )
    return csv_exists


def read_stage_csv(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Read a stage CSV with the study schema; rows that fail to cast are quarantined in ``folder``."""
    if not has_stage_csv(spark, folder, stage):
        raise FileNotFoundError(
            f"{folder} has no {stage}.csv; run {stage} into that folder first"
        )
    return read_external_csv(spark, f"{folder}/{stage}.csv", STUDY_COLUMNS, folder)

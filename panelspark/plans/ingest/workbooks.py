"""Ingest dose reports and weather readings from .xlsx uploads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, count, when

from panelspark.plans.preparation.weather import build_monthly_weather
from panelspark.sources.csv_files import store_csv
from panelspark.sources.headers import Field, file_status, missing_headers
from panelspark.sources.quarantine import quarantine
from panelspark.sources.tables import read_table
from panelspark.sources.workbooks import decode_workbooks, explode_sheet_rows
from panelspark.sources.workspace import (
    materialize,
    resolve_output_folder,
    store_parquet,
)

# Schema for each kind of upload, with the header names used in the workbook templates.
FIELDS_BY_KIND = {
    "dose": (
        Field("province", ["province"]),
        Field("district", ["district"], required=False),
        Field("year", ["year"], "int"),
        Field("mes", ["Mês"]),
        Field("rota1", ["Total Rota 1ª Dose  (0-11 meses)"], "double"),
        Field("rota2", ["Total Rota 2ª Dose  (0-11 meses)"], "double"),
    ),
    "weather": (
        Field("province", ["province"]),
        Field("year", ["year"], "int"),
        Field("week", ["week"], "int"),
        Field("tmin", ["tmin"], "double"),
        Field("tmax", ["tmax"], "double"),
        Field("tp", ["tp"], "double"),
        Field("rh", ["rh"], "double"),
    ),
}


def validate_workbooks(uploads: DataFrame) -> DataFrame:
    """Decode uploads and add the ``missing`` headers for their kind and a validation ``status``."""
    missing = coalesce(
        *(
            when(col("kind") == kind, missing_headers(fields))
            for kind, fields in FIELDS_BY_KIND.items()
        )
    )
    decoded_df = decode_workbooks(uploads).withColumn("missing", missing)
    return decoded_df.withColumn("status", file_status(col("missing")))


def materialize_workbooks(uploads: DataFrame, kind: str) -> DataFrame:
    """Validate uploads of one kind and materialize the result so each file is decoded only once."""
    return materialize(
        validate_workbooks(uploads.filter(col("kind") == kind)), "workbooks"
    )


def rejected_workbooks(validated_df: DataFrame) -> DataFrame:
    """Return the uploads that failed validation, with a ``reason`` and ``detail`` for the sender."""
    return validated_df.filter(col("status") != "ok").select(
        "upload_id",
        "file_name",
        col("status").alias("reason"),
        coalesce("problem", array_join("missing", "; ")).alias("detail"),
    )


def accepted_rows(
    validated_df: DataFrame, kind: str, keep: Sequence[str] = ("upload_id",)
) -> DataFrame:
    """Return the typed sheet rows of the uploads that passed validation."""
    return explode_sheet_rows(
        validated_df.filter(col("status") == "ok"), FIELDS_BY_KIND[kind], keep
    )


def load_workbooks(uploads: DataFrame, kind: str, output_dir: str) -> DataFrame:
    """Return the typed sheet rows for one kind of upload, quarantining invalid files."""
    validated_df = materialize_workbooks(uploads, kind)
    quarantine(rejected_workbooks(validated_df), output_dir, f"{kind}_workbooks")
    return accepted_rows(validated_df, kind)


def dose_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded dose workbooks into one typed table."""
    folder = resolve_output_folder(spark, output_dir)
    dose_df = load_workbooks(
        read_table(spark, data_dir, "workbook_uploads"), "dose", folder
    )
    return store_parquet(dose_df, f"{folder}/dose_workbook_rows")


def weather_workbooks_to_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the readings from all uploaded weather workbooks by month and write them as CSV."""
    folder = resolve_output_folder(spark, output_dir)
    readings = load_workbooks(
        read_table(spark, data_dir, "workbook_uploads"), "weather", folder
    )
    monthly_df = build_monthly_weather(readings, {"readings": count("*")})
    return store_csv(monthly_df, f"{folder}/monthly_weather.csv")

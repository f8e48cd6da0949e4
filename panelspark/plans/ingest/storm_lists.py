"""Ingest storm lists that other teams provide as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from panelspark.functions.names import Aliases, canonicalize_name
from panelspark.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, plain_decimal
from panelspark.plans.preparation.cyclones import storm_fault, storm_month
from panelspark.sources.csv_text import explode_csv_records, parse_csv_text
from panelspark.sources.headers import Field, field_index, file_status, missing_headers
from panelspark.sources.quarantine import quarantine, filter_invalid_rows
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import (
    materialize,
    resolve_output_folder,
    store_parquet,
)

# Columns to load from a storm list, with the header names used in the source files.
STORM_LIST_FIELDS = (
    Field("raw_province", ["Affected areas", "province"]),
    Field("raw_year", ["year"]),
    Field("month", ["month"]),
    Field("event_name", ["Event Name"], required=False),
    Field("wind_kmh", ["Speed_wind_max_kmh"], required=False),
)
# Ordered from narrowest to widest; a column is inferred as the widest type among its values.
COLUMN_TYPES = ("empty", "integer", "float", "text")


def validate_storm_lists(files: DataFrame) -> DataFrame:
    """Parse storm lists and add each file's ``missing`` headers and validation ``status``."""
    parsed_df = parse_csv_text(files).withColumn(
        "missing", missing_headers(STORM_LIST_FIELDS)
    )
    return parsed_df.withColumn("status", file_status(col("missing")))


def load_storm_lists(files: DataFrame, aliases: Aliases, output_dir: str) -> DataFrame:
    """Return valid, typed storm records, quarantining invalid files and records."""
    validated_df = materialize(validate_storm_lists(files), "storm_lists")
    invalid_files = validated_df.filter(col("status") != "ok").select(
        "file_id",
        "file_name",
        col("status").alias("reason"),
        array_join("missing", "; ").alias("detail"),
    )
    quarantine(invalid_files, output_dir, "cyclone_files")

    fields = [
        get("fields", field_index(field)).alias(field.name)
        for field in STORM_LIST_FIELDS
    ]
    year = when(col("raw_year").rlike(r"\A[0-9]{4}\z"), col("raw_year").try_cast("int"))
    records = (
        explode_csv_records(
            validated_df.filter(col("status") == "ok"), keep=["file_id", "header"]
        )
        .select("file_id", "record_no", *fields)
        .withColumns(
            {"province": canonicalize_name(col("raw_province"), aliases), "year": year}
        )
    )
    rejection_reason = storm_fault(col("province"))
    quarantine(
        filter_invalid_rows(records, rejection_reason), output_dir, "cyclone_records"
    )
    return records.filter(rejection_reason.isNull()).select(
        "file_id",
        "record_no",
        "province",
        "year",
        storm_month().alias("month"),
        "event_name",
        plain_decimal(col("wind_kmh")).alias("wind_kmh"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return the inferred type, record count and null count for each column of each readable file."""
    # Prepend an empty placeholder record so that header-only files still appear in the output.
    parsed_df = parse_csv_text(files).withColumn(
        "records", array_prepend("records", "")
    )
    cells = explode_csv_records(parsed_df, keep=["file_id", "header"]).select(
        "file_id", "fields", posexplode("header").alias("index", "name")
    )
    value = get("fields", col("index"))
    type_rank = (
        when(value.isNull(), COLUMN_TYPES.index("empty"))
        .when(value.rlike(INTEGER_PATTERN), COLUMN_TYPES.index("integer"))
        .when(value.rlike(DECIMAL_PATTERN), COLUMN_TYPES.index("float"))
        .otherwise(COLUMN_TYPES.index("text"))
    )
    group_keys = [
        "file_id",
        (col("index") + 1).alias("position"),
        col("name").alias("header"),
    ]
    return cells.groupBy(*group_keys).agg(
        get(lit(list(COLUMN_TYPES)), F.max(type_rank)).alias("inferred_type"),
        (count("*") - 1).alias("records"),
        (count_if(value.isNull()) - 1).alias("null_fields"),
    )


def cyclone_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all CSV storm lists into one typed table with canonical province names."""
    folder = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "cyclone_files")
    records = load_storm_lists(files, read_aliases(spark, data_dir), folder)
    return store_parquet(records, f"{folder}/cyclone_file_rows")


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV storm list to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "cyclone_files"))

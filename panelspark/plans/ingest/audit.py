"""Data quality reports on the raw inputs, intended for data providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    lit,
    sha2,
    size,
    trunc,
    when,
)

from panelspark.functions.dates import (
    parse_date_range,
    month_start,
    slash_date,
    is_valid_year,
)
from panelspark.functions.names import canonicalize_name
from panelspark.operators.balance import join_aggregate
from panelspark.operators.columns import union_all
from panelspark.plans.ingest.storm_lists import validate_storm_lists
from panelspark.plans.ingest.workbooks import validate_workbooks
from panelspark.plans.preparation.cyclones import storm_fault, storm_month
from panelspark.plans.preparation.doses import report_fault
from panelspark.plans.preparation.weather import reading_fault
from panelspark.sources.quarantine import quarantine_path, filter_invalid_rows
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import resolve_output_folder, store_parquet

# Maps each source to (table, province column, period column, row validator).
_SOURCES = {
    "dose": ("dose_reports", "province", "mes", report_fault),
    "weather": ("weather_weeks", "province", "week", reading_fault),
    "cyclone": ("cyclone_events", "affected_areas", "month", storm_fault),
}


def province_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw province spelling to its canonical name, and count occurrences by source."""
    raw_names = union_all(
        read_table(spark, data_dir, table).select(
            col(province_col).alias("raw_name"), lit(source).alias("source")
        )
        for source, (table, province_col, _, _) in _SOURCES.items()
    )
    count_aggs = [
        count_if(col("source") == source).alias(f"{source}_rows") for source in _SOURCES
    ]
    spellings = (
        raw_names.dropna(subset=["raw_name"]).groupBy("raw_name").agg(*count_aggs)
    )
    province = canonicalize_name(col("raw_name"), read_aliases(spark, data_dir))
    return spellings.select(
        "raw_name", province.alias("province"), *spellings.columns[1:]
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every source row that cannot be mapped to a province-month, with the reason."""
    aliases = read_aliases(spark, data_dir)
    rejected_dfs = []
    for source, (table, province_col, period_col, validator) in _SOURCES.items():
        source_df = read_table(spark, data_dir, table)
        report_id = col("report_id") if source == "dose" else lit(None)
        rejected_dfs.append(
            filter_invalid_rows(
                source_df, validator(canonicalize_name(col(province_col), aliases))
            ).select(
                lit(source).alias("source"),
                report_id.cast("long").alias("report_id"),
                col(province_col).alias("raw_province"),
                "year",
                col(period_col).cast("string").alias("raw_period"),
                "reason",
            )
        )
    path = quarantine_path(resolve_output_folder(spark, output_dir), "rejected_rows")
    return store_parquet(union_all(rejected_dfs), path)


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every uploaded file for readability, required headers and duplicate content."""
    workbooks = read_table(spark, data_dir, "workbook_uploads").select(
        col("upload_id").alias("file_id"), "kind", "content"
    )
    storm_lists = read_table(spark, data_dir, "cyclone_files")
    return _build_file_report(
        "workbook", workbooks, validate_workbooks(workbooks)
    ).unionByName(
        _build_file_report("csv", storm_lists, validate_storm_lists(storm_lists))
    )


def cyclone_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text storm dates, and check each landfall against the listed month and period."""
    events = read_table(spark, data_dir, "cyclone_events").select(
        "event_name", "period_of_occurring", "landfall", "month", "year"
    )
    start, end = parse_date_range(col("period_of_occurring"))
    date_cols = {
        "landfall_date": slash_date(col("landfall")),
        "start_date": start,
        "end_date": end,
    }
    listed_month = month_start(
        when(is_valid_year(col("year")), col("year")), storm_month()
    )
    checks = {
        "month_agrees": trunc("landfall_date", "month") == listed_month,
        "in_period": when(
            col("start_date").isNotNull(),
            col("landfall_date").between(col("start_date"), col("end_date")),
        ),
    }
    return events.distinct().withColumns(date_cols).withColumns(checks)


def _build_file_report(
    source: str, files: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return one row per file, detecting duplicates by SHA-256 digest to avoid shuffling contents."""
    digests = files.select("file_id", sha2("content", 256).alias("digest"))
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("file_id").alias("same_as"), count("*").alias("files"))
        .filter("files > 1")
    )
    duplicate_files = join_aggregate(digests, duplicate_digests, ["digest"]).filter(
        "file_id <> same_as"
    )
    summary = validation_results.select(
        "file_id",
        "status",
        array_size("missing").alias("missing_headers"),
        when(col("status") != "unreadable", size("records").cast("long")).alias(
            "data_rows"
        ),
    )
    report = summary.join(duplicate_files, "file_id", "left")
    return report.select(lit(source).alias("source"), *summary.columns, "same_as")

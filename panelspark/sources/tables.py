"""Input table schemas and readers. Each table is a file or directory in the data directory, named
``<name>.parquet``. Batch jobs also accept ``<name>.csv``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelspark.functions.names import Aliases
from panelspark.sources import filesystem
from panelspark.sources.foreign_csv import read_external_csv

# Source tables of the feature table.
RAW_TABLES = ("dose_reports", "weather_weeks", "cyclone_events", "province_aliases")
# Explicit schemas for sources that do not provide one: streams and CSV files.
SCHEMAS = {
    "dose_reports": """
        report_id bigint, province string, district_id bigint, district string, year int,
        mes string, rota1 double, rota2 double, remark string, received_at timestamp""",
    "weather_weeks": """
        province string, year int, week int, tmin double, tmax double, tp double, rh double,
        received_at timestamp""",
    "cyclone_events": """
        event_name string, period_of_occurring string, affected_areas string, gravity string,
        speed_wind_max_kmh int, diameter_max_km int, air_pressure_min_mbar int, month string,
        year int, landfall string""",
    "dose_corrections": """
        correction_id bigint, report_id bigint, withdrawn boolean, province string,
        district_id bigint, district string, year int, mes string, rota1 double, rota2 double,
        remark string, issued_at timestamp""",
    "province_aliases": "rule_id bigint, old_text string, new_text string",
    "workbook_uploads": """
        upload_id bigint, kind string, file_name string, uploaded_at timestamp, content binary""",
    "score_log": """
        score_id bigint, run_name string, repeat_no int, fold int, province string, year int,
        month int, actual int, proba double,
        contributions array<struct<feature: string, amount: double>>, scored_at timestamp""",
}

# Alias rules are inlined into the query plan, so their number must be bounded.
MAX_ALIASES = 10_000


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read an input table with its actual columns, so that jobs can validate the schema.

    CSV rows that fail to parse or cast are quarantined under ``output_dir``, or raise an error if
    ``strict``.
    """
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_external_csv(spark, path, SCHEMAS.get(name), output_dir, strict)
    return spark.read.parquet(path)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir`` as Parquet or CSV."""
    return filesystem.exists(spark, _resolve_table_path(spark, data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def table_fingerprints(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, str]:
    """Map table paths to fingerprints that change when files are added, removed or replaced."""
    paths = (_resolve_table_path(spark, data_dir, name) for name in names)
    return {
        p: filesystem.fingerprint(spark, p)
        for p in paths
        if filesystem.exists(spark, p)
    }


def read_aliases(spark: SparkSession, data_dir: str) -> Aliases:
    """Read the replacement rules that normalize province names, ordered by rule id."""
    if not has_table(spark, data_dir, "province_aliases"):
        raise FileNotFoundError(
            f"{data_dir} has no table province_aliases; to use no aliases, give one without rows"
        )
    rules_df = read_table(spark, data_dir, "province_aliases").filter(
        col("old_text") != ""
    )
    rules = rules_df.orderBy("rule_id").take(MAX_ALIASES + 1)
    if len(rules) > MAX_ALIASES:
        raise ValueError(f"province_aliases has more than {MAX_ALIASES} rules")
    return [(rule.old_text, rule.new_text or "") for rule in rules]


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    is_csv_only = filesystem.exists(spark, csv_path) and not filesystem.exists(
        spark, parquet_path
    )
    return csv_path if is_csv_only else parquet_path

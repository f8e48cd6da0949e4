"""Load dose reports from a manually edited CSV file."""

from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.foreign_csv import load_csv

DOSE_COLUMNS = """
    report_id bigint, province string, year int, mes string, rota1 double, rota2 double,
    remark string"""


def load_dose_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the folder's ``dose_reports.csv``, and say of each record where and how it stands.

    Accepted rows are written to the table ``accepted``. Records with broken quoting, surplus or
    missing fields or malformed numbers are quarantined with their line, reason and text.
    """
    return load_csv(
        spark, f"{data_dir}/dose_reports.csv", DOSE_COLUMNS, output_dir, strict
    )

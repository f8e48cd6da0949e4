"""Export the dose panel as sorted CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelspark.operators.series import Series
from panelspark.plans.preparation.doses import DOSE_COUNT_COLUMNS, build_dose_panel
from panelspark.sources.csv_files import store_csv
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import resolve_output_folder
from panelspark.study import LABEL, PROVINCE_MONTH

EXPORT_VALUE_COLUMNS = (
    *PROVINCE_MONTH,
    "month_start",
    *DOSE_COUNT_COLUMNS,
    "completion_rate",
    LABEL,
    "remark",
)


def with_export_position(panel: DataFrame) -> DataFrame:
    """Sort by province (nulls last), month and report ID, and add a global row number ``position``."""
    df = panel.withColumn("unnamed", col("province").isNull())
    global_order = Series.of(df, [], ["unnamed", *PROVINCE_MONTH, "report_id"])
    numbered_df = global_order.number_rows(df, "position")
    return numbered_df.select(
        "report_id", "position", *EXPORT_VALUE_COLUMNS
    ).sortWithinPartitions("position")


def sorted_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dose panel as globally sorted CSV files (in file name order) and read them back.

    Few CSV readers distinguish empty strings from nulls, so both are exported as an empty field.
    """
    panel = with_export_position(
        build_dose_panel(read_table(spark, data_dir, "dose_reports"))
    )
    export_df = panel.replace("", None, subset=["province", "remark"])
    return store_csv(
        export_df, f"{resolve_output_folder(spark, output_dir)}/sorted_dose_panel.csv"
    )

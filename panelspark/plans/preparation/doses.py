"""Transform dose reports into a panel with completion rates and drop labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from panelspark.functions.dates import (
    MONTH_ABBREVIATIONS,
    month_from_name,
    month_start,
    is_valid_year,
)
from panelspark.functions.flags import any_null_flag, decrease_flag
from panelspark.functions.numbers import finite, signed_ratio
from panelspark.operators.columns import reorder_columns, require_columns
from panelspark.operators.series import Series, Shift
from panelspark.sources.csv_files import store_csv
from panelspark.sources.quarantine import (
    invalid_key_reason,
    quarantine,
    filter_invalid_rows,
)
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import resolve_output_folder
from panelspark.study import DOSE_INTERVAL, DROP_PCT, LABEL

DOSE_COUNT_COLUMNS = ("rota1", "rota2")
REPORT_KEY = ("report_id",)
REPORT_COLUMNS = ("province", "year", "mes", *DOSE_COUNT_COLUMNS)
# Columns that follow the key columns in the dose panel and its downstream tables.
DOSE_PANEL_VALUE_COLUMNS = (
    "district_id",
    "district",
    "month_start",
    *DOSE_COUNT_COLUMNS,
    "remark",
    "received_at",
    "rota1_lag2",
    "rota2_lag1",
    "completion_rate",
    "completion_rate_pct_change",
    LABEL,
    "rota_data_missing",
)


def report_fault(province: Column | None = None) -> Column:
    """Return the reason a report is invalid, checking the canonical ``province`` if given."""
    return invalid_key_reason(
        col("year"), month_from_name(col("mes")).isNotNull(), province
    )


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with valid dates, parse ``month`` and set non-finite dose counts to null."""
    require_columns(reports, REPORT_COLUMNS, "dose reports")
    casts = {"year": col("year").cast("int"), "month": month_from_name(col("mes"))}
    casts |= {dose: finite(col(dose).cast("double")) for dose in DOSE_COUNT_COLUMNS}
    has_valid_date = is_valid_year(col("year")) & col("mes").isin(MONTH_ABBREVIATIONS)
    return reports.filter(has_valid_date).withColumns(casts).drop("mes")


def build_dose_panel(
    reports: DataFrame, report_key: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Add lags, a completion rate, a drop label and a missing flag to reports with valid dates.

    Reports are partitioned by raw province and ordered by month, then by the unique ``report_key``.
    Lags are row offsets, not month offsets. The completion rate is second doses divided by the
    first doses two rows earlier; a 10% decrease from the previous row is labelled a drop. Null dose
    counts are filled with 0 only after these calculations. Extra columns pass through.
    """
    panel, _ = build_sliced_dose_panel(reports, report_key)
    return panel.drop("_slice")


def build_sliced_dose_panel(
    reports: DataFrame, report_key: Sequence[str] = REPORT_KEY
) -> tuple[DataFrame, Series]:
    """Return the dose panel with its ``_slice`` column, and the series that partitions it."""
    normalized_df = normalize_reports(
        require_columns(reports, report_key, "dose reports")
    )
    shifts = {
        "rota1_lag2": Shift("rota1", DOSE_INTERVAL),
        "rota2_lag1": Shift("rota2", 1),
        "_previous_due": Shift("rota1", DOSE_INTERVAL + 1),
    }
    series = Series.of(normalized_df, ["province"], ["year", "month", *report_key])
    has_province = col("province").isNotNull()
    previous_rate = signed_ratio(col("rota2_lag1"), col("_previous_due"))
    rate_change = signed_ratio(col("completion_rate"), previous_rate) - 1
    panel = (
        series.shift_in_slices(normalized_df, shifts)
        .withColumns({name: when(has_province, col(name)) for name in shifts})
        .withColumn("completion_rate", signed_ratio(col("rota2"), col("rota1_lag2")))
        .withColumn("completion_rate_pct_change", rate_change)
        .withColumns(
            {
                "month_start": month_start(col("year"), col("month")),
                LABEL: decrease_flag(col("completion_rate_pct_change"), DROP_PCT),
                "rota_data_missing": any_null_flag(DOSE_COUNT_COLUMNS),
            }
        )
        .fillna(0.0, list(DOSE_COUNT_COLUMNS))
        .drop("_previous_due")
    )
    column_order = [*report_key, "province", "year", "month", *DOSE_PANEL_VALUE_COLUMNS]
    return reorder_columns(panel, column_order), series


def validate_report_dates(
    reports: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine reports with invalid dates, or raise if ``strict``; return the input unchanged."""
    require_columns(reports, REPORT_COLUMNS, "dose reports")
    quarantine(
        filter_invalid_rows(reports, report_fault()), output_dir, "dose_reports", strict
    )
    return reports


def dose_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a labelled panel from the dose reports and write it as CSV."""
    folder = resolve_output_folder(spark, output_dir)
    reports = read_table(spark, data_dir, "dose_reports", folder, strict)
    panel = build_dose_panel(validate_report_dates(reports, folder, strict))
    return store_csv(panel, f"{folder}/dose_panel.csv", reports.count())

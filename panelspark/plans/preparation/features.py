"""Build the feature table and alternative labels from the merged panel."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelspark.functions.flags import any_null_flag, decrease_flag
from panelspark.functions.numbers import signed_ratio
from panelspark.operators.balance import sort_partition_settings
from panelspark.operators.columns import require_columns
from panelspark.operators.imputation import with_imputed_lags
from panelspark.operators.series import Shift
from panelspark.plans.preparation.handover import (
    has_stage_csv,
    should_use_stage_csv,
    read_stage_csv,
)
from panelspark.plans.preparation.merge import read_merged_panel
from panelspark.plans.preparation.provinces import province_series
from panelspark.sources.csv_files import store_csv
from panelspark.sources.stages import read_completed_stage
from panelspark.sources.workspace import materialize, resolve_output_folder
from panelspark.study import (
    ALTERNATIVE_LABELS,
    CYCLONE_FEATURES,
    DOSE_FEATURES,
    LABEL,
    PANEL_KEY,
    WEATHER_LAGS,
    WEATHER_MEASURES,
)


def build_feature_table(merged_df: DataFrame) -> DataFrame:
    """Replace the same-month weather of a materialized merged panel with imputed lags.

    ``weather_data_missing`` flags nulls before imputation. Imputation uses the next row and means
    over the full period, so these lags leak future data and are unsuitable for forecasting.
    """
    require_columns(merged_df, [*PANEL_KEY, *WEATHER_MEASURES], "merged panel")
    flagged = merged_df.withColumn(
        "weather_data_missing", any_null_flag(WEATHER_MEASURES)
    )
    lagged = with_imputed_lags(
        flagged, province_series(merged_df), WEATHER_MEASURES, WEATHER_LAGS
    )
    return lagged.drop(*WEATHER_MEASURES)


def with_drop_labels(
    panel: DataFrame, thresholds: Mapping[str, float] = ALTERNATIVE_LABELS
) -> DataFrame:
    """Add ``rate_change`` relative to the province's previous row, and one label per threshold.

    The panel's main label is computed before province names are canonicalized and missing months
    are added, so it can disagree with these labels.
    """
    require_columns(panel, [*PANEL_KEY, "completion_rate"], "panel")
    rate_change = signed_ratio(col("completion_rate"), col("_previous_rate")) - 1
    labels = {
        name: decrease_flag(col("rate_change"), pct) for name, pct in thresholds.items()
    }
    return (
        province_series(panel)
        .shift(panel, {"_previous_rate": Shift("completion_rate", 1)})
        .withColumn("rate_change", rate_change)
        .withColumns(labels)
        .drop("_previous_rate")
    )


def read_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feature table used for modelling.

    If ``data_dir`` holds a feature table written by an earlier job, read it. Otherwise, build it
    from the raw tables with only the key, label, feature and cyclone flag columns.
    """
    features_df, _ = _read_model_table_and_source(spark, data_dir)
    return features_df


def store_model_rows(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``transform`` of the feature table, sizing partitions to the table's row count."""
    features_df, source_df = _read_model_table_and_source(spark, data_dir)
    return materialize(
        transform(features_df), "feature_matrix", sort_partition_settings(source_df)
    )


def stored_feature_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read a preparation run's feature table, falling back to the stage CSV, or return None."""
    stored_df = read_completed_stage(spark, folder, "feature_table")
    if stored_df is None and has_stage_csv(spark, folder, "feature_table"):
        return read_stage_csv(spark, folder, "feature_table")
    return stored_df


def feature_stage(spark: SparkSession, study_dir: str) -> DataFrame:
    """Build and write the feature table using only the merged panel CSV in ``study_dir``."""
    return _store_features(read_stage_csv(spark, study_dir, "merged_panel"), study_dir)


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and lag the merged panel's weather, and write the feature table as CSV.

    An existing merged panel CSV in the output folder is reused.
    """
    folder = resolve_output_folder(spark, output_dir)
    if should_use_stage_csv(spark, folder, "merged_panel"):
        return feature_stage(spark, folder)
    return _store_features(read_merged_panel(spark, data_dir), folder)


def drop_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label drops of 5, 15 and 20 percent on the merged panel, alongside the main label."""
    labelled = with_drop_labels(
        read_merged_panel(spark, data_dir, ["completion_rate", LABEL])
    )
    return labelled.select(
        *PANEL_KEY, "completion_rate", "rate_change", LABEL, *ALTERNATIVE_LABELS
    )


def _read_model_table_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table and its materialized source, which has the same row count."""
    if (stored_df := stored_feature_table(spark, data_dir)) is not None:
        return stored_df, stored_df
    columns = [LABEL, *DOSE_FEATURES, *CYCLONE_FEATURES, *WEATHER_MEASURES]
    merged_df = read_merged_panel(spark, data_dir, columns)
    return build_feature_table(merged_df), merged_df


def _store_features(merged_df: DataFrame, folder: str) -> DataFrame:
    return store_csv(
        build_feature_table(merged_df), f"{folder}/feature_table.csv", merged_df.count()
    )

"""Three strategies for imputing missing weather values per province-month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, last, lit

from panelspark.functions.dates import month_index
from panelspark.operators.calendar import complete_calendar
from panelspark.operators.columns import alias_columns, unpivot_records
from panelspark.operators.imputation import fill_from_nearest, impute_monthly_measures
from panelspark.plans.preparation.coverage import read_calendar
from panelspark.plans.preparation.weather import (
    aggregate_monthly_weather,
    read_canonical_monthly_weather,
)
from panelspark.sources.tables import read_aliases, read_table
from panelspark.study import (
    PROVINCE_MONTH,
    STUDY_PERIOD,
    WEATHER_LAGS,
    WEATHER_MEASURES,
)


def point_in_time_lags(monthly_df: DataFrame) -> DataFrame:
    """Return the latest values at least one and two months old, per province and study month.

    ``monthly_df`` has one row per province-month with readings. No data from the current month,
    later months or other provinces is used, so these lags are safe for forecasting.
    """
    observed_df = monthly_df.select(*PROVINCE_MONTH, *WEATHER_MEASURES)
    calendar_df = complete_calendar(observed_df, ["province"], STUDY_PERIOD)
    pre_study_df = observed_df.filter(col("year") < STUDY_PERIOD.first_year)
    window = Window.partitionBy("province").orderBy(month_index())
    lags = {
        f"{measure}_lag{lag}": last(measure, ignorenulls=True).over(
            window.rangeBetween(Window.unboundedPreceding, -lag)
        )
        for measure in WEATHER_MEASURES
        for lag in WEATHER_LAGS
    }
    lagged_df = calendar_df.unionByName(pre_study_df).select(
        *PROVINCE_MONTH, *alias_columns(lags)
    )
    return lagged_df.filter(STUDY_PERIOD.covers(col("year")))


def imputed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute weather for every province-month of the panel and record each value's source."""
    aliases = read_aliases(spark, data_dir)
    monthly_df = aggregate_monthly_weather(
        read_table(spark, data_dir, "weather_weeks"), aliases
    )
    joined_df = read_calendar(spark, data_dir, aliases).join(
        monthly_df, list(PROVINCE_MONTH), "left"
    )
    measures_df = joined_df.select(*PROVINCE_MONTH, *WEATHER_MEASURES)
    return impute_monthly_measures(measures_df, ["province"], WEATHER_MEASURES)


def iterative_neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill weather gaps of any length from the nearest observations, with no fallback to means."""
    observed_df = read_canonical_monthly_weather(spark, data_dir).select(
        *PROVINCE_MONTH, *WEATHER_MEASURES
    )
    # Fill the measures in wide format and unpivot only after the sorts.
    filled_df = complete_calendar(observed_df, ["province"], STUDY_PERIOD)
    records = []
    for measure in WEATHER_MEASURES:
        filled_df = fill_from_nearest(filled_df, ["province"], measure)
        filled_df = filled_df.withColumnRenamed("distance", f"{measure}_distance")
        fill_round = col(f"{measure}_distance").cast("int")
        records.append(
            {"measure": lit(measure), "value": col(measure), "fill_round": fill_round}
        )
    return unpivot_records(filled_df, records, PROVINCE_MONTH)


def past_only_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lagged weather features that never use the current or a later month."""
    return point_in_time_lags(read_canonical_monthly_weather(spark, data_dir))

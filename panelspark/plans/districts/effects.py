"""Associations of cyclones and weather with district completion rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    when,
)

from panelspark.functions.dates import month_index
from panelspark.functions.numbers import finite, positive_ratio
from panelspark.ml.inference import fit_clustered_logistic
from panelspark.operators.association import Contrast, association_tests, two_by_two
from panelspark.operators.calendar import (
    by_month,
    event_flags,
    flag_events,
    shift_months,
)
from panelspark.operators.columns import (
    ensure_flags,
    alias_columns,
    unpivot_aggregates,
    unpivot_records,
)
from panelspark.operators.fixed_effects import fit_two_way_fixed_effects
from panelspark.operators.statistics import correlation, exact_median
from panelspark.plans.districts.panel import read_district_panel, read_panel_and_storms
from panelspark.plans.preparation.weather import aggregate_monthly_weather
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import materialize
from panelspark.study import (
    CYCLONE_FEATURES,
    CYCLONE_LAGS,
    DISTRICT_MONTH,
    LAGGED_WEATHER,
    PROVINCE_MONTH,
    STUDY_PERIOD,
    WEATHER_LAGS,
    WEATHER_MEASURES,
)

# Maps each exposure flag column to its lag in months.
_EXPOSURE_LAGS = dict(zip(CYCLONE_FEATURES, (0, *CYCLONE_LAGS)))
# Critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def drop_cyclone_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether district drops are associated with cyclones up to four months earlier."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    rate_changes = panel.filter("rate_change IS NOT NULL")
    flagged_df = flag_events(rate_changes, storms, ["province"], _EXPOSURE_LAGS)
    contrasts = [
        Contrast({"lag_months": lag}, col("drop_flag") == 1, col(name) == 1)
        for name, lag in _EXPOSURE_LAGS.items()
    ]
    return association_tests(two_by_two(flagged_df, contrasts))


def weather_drop_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relate weather at one- and two-month lags to district completion rates and drops."""
    aliases = read_aliases(spark, data_dir)
    panel = read_district_panel(spark, data_dir, aliases).filter(
        "rate_change IS NOT NULL"
    )
    weather = aggregate_monthly_weather(
        read_table(spark, data_dir, "weather_weeks"), aliases
    )
    lagged_weather = shift_months(weather, WEATHER_LAGS, "lag")
    joined_df = panel.join(lagged_weather.hint("merge"), list(PROVINCE_MONTH))
    summaries = []
    for measure in WEATHER_MEASURES:
        for lag in WEATHER_LAGS:
            value = when(col("lag") == lag, col(measure))
            summaries.append(
                {
                    "measure": lit(measure),
                    "lag_months": lit(lag),
                    "pairs": count(value),
                    "correlation": correlation(value, col("completion_rate")),
                    "mean_before_drop": avg(when(col("drop_flag") == 1, value)),
                    "mean_otherwise": avg(when(col("drop_flag") == 0, value)),
                }
            )
    return unpivot_aggregates(joined_df, summaries)


def cyclone_event_study(
    spark: SparkSession, data_dir: str, reach: int = 4
) -> DataFrame:
    """Summarize reporting and completion for each month within ``reach`` months of a cyclone."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    events = storms.select(*PROVINCE_MONTH).distinct()
    event_months = shift_months(events, range(-reach, reach + 1), "offset_months")
    joined_df = panel.join(event_months.hint("merge"), list(PROVINCE_MONTH))
    joined_df = materialize(
        joined_df.select("offset_months", "reported", "drop_flag", "completion_rate"),
        "event_months",
    )
    count_aggs = {
        "district_months": count("*"),
        "reported": F.sum("reported"),
        "drops": F.sum("drop_flag"),
    }
    mean_rate = avg("completion_rate").alias("mean_rate")
    totals = joined_df.groupBy("offset_months").agg(
        *alias_columns(count_aggs), mean_rate
    )
    medians = exact_median(
        joined_df, ["offset_months"], "completion_rate", "median_rate"
    )
    offsets = spark.range(-reach, reach + 1).select(
        col("id").cast("int").alias("offset_months")
    )
    return (
        offsets.join(totals, "offset_months", "left")
        .join(medians, "offset_months", "left")
        .fillna(0, list(count_aggs))
    )


def storm_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare second doses in each storm's month with the previous month in affected provinces."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    dose_aggs = {
        "districts": count("*"),
        "doses_before": F.sum("rota2_before"),
        "doses_during": F.sum("rota2"),
    }
    # Pre-aggregate by province so that the join does not repeat district rows for every storm.
    province_totals = (
        panel.withColumn("rota2_before", F.lag("rota2").over(by_month("district_id")))
        .dropna(subset=["rota2", "rota2_before"])
        .groupBy(*PROVINCE_MONTH)
        .agg(*alias_columns(dose_aggs))
    )
    affected_provinces = (
        storms.dropna(subset=["event_name"])
        .groupBy("event_name", *PROVINCE_MONTH)
        .agg(F.max("speed_wind_max_kmh").alias("wind_kmh"))
    )
    return (
        affected_provinces.join(province_totals, list(PROVINCE_MONTH), "left")
        .groupBy("event_name", "year", "month")
        .agg(
            count("*").alias("provinces"),
            F.max("wind_kmh").alias("wind_kmh"),
            *(F.sum(name).alias(name) for name in dose_aggs),
        )
        .fillna(0, list(dose_aggs))
        .withColumn(
            "dose_change", positive_ratio(col("doses_during"), col("doses_before")) - 1
        )
    )


def cyclone_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cyclone effects on completion over five months, with district and month fixed effects."""
    panel, storms = read_panel_and_storms(spark, data_dir)
    rates = panel.filter("completion_rate IS NOT NULL").select(
        "district_id", *PROVINCE_MONTH, "completion_rate"
    )
    flagged_df = materialize(
        flag_events(rates, storms, ["province"], _EXPOSURE_LAGS), "rated_months"
    )
    effects = fit_two_way_fixed_effects(
        flagged_df,
        entity="district_id",
        period=month_index() - STUDY_PERIOD.first_month,
        periods=STUDY_PERIOD.months,
        regressors=list(_EXPOSURE_LAGS),
        outcome="completion_rate",
    )
    summaries = [
        {
            "lag_months": lit(lag),
            "effect": lit(effects[index] if effects else None).cast("double"),
            "total_rows": count("*"),
            "exposed_rows": count_if(col(name) == 1),
        }
        for index, (name, lag) in enumerate(_EXPOSURE_LAGS.items())
    ]
    return unpivot_aggregates(flagged_df, summaries)


def adjusted_drop_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mutually adjusted odds ratios of a drop for cyclone exposure and lagged weather.

    The model uses district-months with a non-null rate change and both months of lagged weather.
    The 95% confidence intervals are clustered by province, as its districts share storms and
    weather. Estimates are null unless the data has both outcomes and at least two provinces.
    """
    storm_lags = {f"cyclone_lag{lag}": lag for lag in _EXPOSURE_LAGS.values()}
    cases = _materialize_drop_cases(spark, data_dir, storm_lags)
    features = [*storm_lags, *LAGGED_WEATHER]
    counts_df = cases.agg(count("*"), count_distinct("province"), F.sum("label"))
    (num_cases, num_provinces, num_drops), estimates = counts_df.first(), {}
    if num_provinces > 1 and 0 < num_drops < num_cases:
        estimates = fit_clustered_logistic(cases, DISTRICT_MONTH, features, "province")

    def summarize_term(term: str) -> dict[str, Column]:
        coef, std_error = (
            lit(value).cast("double") for value in estimates.get(term, (None, None))
        )
        return {
            "term": lit(term),
            "weight": coef,
            "std_error": std_error,
            "odds_ratio": exp(coef),
            "odds_low": exp(coef - _Z_SCORE_95 * std_error),
            "odds_high": exp(coef + _Z_SCORE_95 * std_error),
            "cases": lit(num_cases).cast("long"),
            "provinces": lit(num_provinces).cast("long"),
        }

    return unpivot_records(
        spark.range(0, 1, 1, 1), map(summarize_term, ["intercept", *features])
    )


def _materialize_drop_cases(
    spark: SparkSession, data_dir: str, storm_lags: dict[str, int]
) -> DataFrame:
    panel, storms = read_panel_and_storms(spark, data_dir)
    readings = read_table(spark, data_dir, "weather_weeks")
    weather = aggregate_monthly_weather(readings, read_aliases(spark, data_dir))
    lag_aggs = {
        f"{measure}_lag{lag}": F.max(when(col("lag") == lag, finite(col(measure))))
        for measure in WEATHER_MEASURES
        for lag in WEATHER_LAGS
    }
    lagged_weather = (
        shift_months(weather, WEATHER_LAGS, "lag")
        .groupBy(*PROVINCE_MONTH)
        .agg(*alias_columns(lag_aggs))
    )
    # Join storms and weather first, so the district rows need only one join to a materialized table.
    storm_flags = event_flags(storms, ["province"], storm_lags)
    features_df = ensure_flags(
        lagged_weather.dropna().join(storm_flags, list(PROVINCE_MONTH), "left"),
        storm_lags,
    )
    rate_changes = panel.filter("rate_change IS NOT NULL")
    outcomes = rate_changes.select(
        "district_id", *PROVINCE_MONTH, col("drop_flag").alias("label")
    )
    cases = outcomes.join(
        materialize(features_df, "known_before"), list(PROVINCE_MONTH)
    )
    return materialize(cases, "drop_cases")

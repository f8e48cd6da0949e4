"""Impute missing measures from adjacent rows, then the entity mean, then the overall mean.

Each mean includes the values imputed by the preceding steps.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from panelspark.functions.dates import month_index
from panelspark.functions.numbers import mean_ignoring_nulls
from panelspark.operators.balance import sort_partition_settings
from panelspark.operators.calendar import by_month
from panelspark.operators.columns import alias_columns
from panelspark.operators.series import Series, Shift
from panelspark.sources.workspace import materialize


def neighbour_fill(value: Column, previous_value: Column, next_value: Column) -> Column:
    """Return ``value``, falling back to the mean of its non-null neighbours."""
    return coalesce(value, mean_ignoring_nulls(previous_value, next_value))


def fill_with_overall_mean(
    df: DataFrame, columns: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Replace nulls with each column's overall mean, optionally weighted. Reads ``df`` twice."""
    weight = col(weight_column) if weight_column else lit(1)
    mean_exprs = {
        c: try_divide(F.sum(col(c) * weight), F.sum(when(col(c).isNotNull(), weight)))
        for c in columns
    }
    overall_means = df.agg(*alias_columns(mean_exprs)).first()
    return df.withColumns({c: coalesce(c, lit(overall_means[c])) for c in columns})


def impute_monthly_measures(
    monthly_df: DataFrame, entity: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Impute the measures of a complete calendar, recording each value's source in ``<m>_source``.

    The sources are ``observed``, ``neighbour``, the entity key name, ``global`` and ``none``.
    """
    window = by_month(*entity)
    neighbour_filled_df = monthly_df.withColumns(
        {
            f"_near_{m}": neighbour_fill(
                col(m), lag(m).over(window), lead(m).over(window)
            )
            for m in measures
        }
    )
    values = {
        m: coalesce(f"_near_{m}", avg(f"_near_{m}").over(Window.partitionBy(*entity)))
        for m in measures
    }
    sources = {
        f"{m}_source": when(col(m).isNotNull(), "observed")
        .when(col(f"_near_{m}").isNotNull(), "neighbour")
        .when(values[m].isNotNull(), "_".join(entity))
        for m in measures
    }
    entity_filled_df = neighbour_filled_df.withColumns(values | sources).select(
        *monthly_df.columns, *sources
    )
    imputed_df = fill_with_overall_mean(
        materialize(entity_filled_df, "entity_filled"), measures
    )
    fallback_sources = {
        m: when(col(m).isNull(), "none").otherwise("global") for m in measures
    }
    return imputed_df.withColumns(
        {
            f"{m}_source": coalesce(f"{m}_source", source)
            for m, source in fallback_sources.items()
        }
    )


def fill_from_nearest(
    monthly_df: DataFrame, entity: Sequence[str], value_column: str
) -> DataFrame:
    """Fill nulls in a complete calendar from the nearest observed month, averaging ties.

    This equals repeating the neighbour fill until convergence, but takes one pass. ``distance`` is
    the number of months to that observation, and so the iteration that would have filled the month.
    """
    observation = when(
        col(value_column).isNotNull(),
        struct(month_index().alias("at"), col(value_column).alias("value")),
    )
    # Both directions use the same window ordering, so they and any other filled columns share a sort.
    window = by_month(*entity)
    neighbours = {
        "_before": last("_seen", ignorenulls=True).over(window),
        "_after": expr("lead(_seen) IGNORE NULLS").over(window),
    }
    gaps = {side: F.abs(col(f"{side}.at") - month_index()) for side in neighbours}
    distance = least(*gaps.values())
    nearest_values = [
        when(gap == distance, col(f"{side}.value")) for side, gap in gaps.items()
    ]
    return (
        monthly_df.withColumn("_seen", observation)
        .withColumns(neighbours)
        .withColumns(
            {
                value_column: neighbour_fill(col(value_column), *nearest_values),
                "distance": distance,
            }
        )
        .drop("_seen", *neighbours)
    )


def with_imputed_lags(
    df: DataFrame, series: Series, measures: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add ``<measure>_lag<n>``, the imputed measure ``n`` rows earlier in the series.

    An entity's first rows have no such row, so they use the lag column's entity mean, falling back
    to its overall mean. Imputing, lagging and imputing again would shuffle at every step. Instead,
    one window covers all offsets, and all means come from one small per-entity aggregate.
    """
    lagged_df = _with_neighbour_filled_lags(df, series, measures, [0, *lags])
    means_df = _entity_means(
        lagged_df, series.entity, measures, lags, sort_partition_settings(df)
    )
    imputed_lags = {
        f"{m}_lag{n}": when(
            col(f"_exists{n}"), coalesce(f"_{m}_near{n}", f"_{m}_mean0")
        ).otherwise(col(f"_{m}_mean{n}"))
        for m in measures
        for n in lags
    }
    return lagged_df.join(means_df, series.partition, "left").select(
        *df.columns, *alias_columns(imputed_lags)
    )


def _with_neighbour_filled_lags(
    df: DataFrame, series: Series, measures: Sequence[str], lags: Sequence[int]
) -> DataFrame:
    """Add ``_exists<n>``, whether lag ``n`` exists, and its filled values ``_<m>_near<n>``."""
    offsets = range(-1, max(lags) + 2)
    shifts = {f"_{m}_at{n}": Shift(m, n) for m in measures for n in offsets}
    shifts |= {f"_exists{n}": Shift("_row", n, False) for n in lags}
    filled_lags = {
        f"_{m}_near{n}": when(
            col(f"_exists{n}"),
            neighbour_fill(*(col(f"_{m}_at{offset}") for offset in (n, n + 1, n - 1))),
        )
        for m in measures
        for n in lags
    }
    return series.shift_in_slices(df.withColumn("_row", lit(True)), shifts).withColumns(
        filled_lags
    )


def _entity_means(
    lagged_df: DataFrame,
    entity: Sequence[str],
    measures: Sequence[str],
    lags: Sequence[int],
    settings: Mapping[str, str],
) -> DataFrame:
    """Return entity fallbacks ``_<m>_mean<n>`` for each measure (``n`` = 0) and lag, per slice."""
    aggregates = {
        "_rows": count("*"),
        "_slices": sequence(F.min("_slice"), F.max("_slice")),
    }
    aggregates |= {f"_rows{n}": count_if(f"_exists{n}") for n in lags}
    lag_means = {}
    for m in measures:
        aggregates[f"_{m}_mean0"] = avg(f"_{m}_near0")
        for n in lags:
            aggregates[f"_{m}_sum{n}"] = coalesce(F.sum(f"_{m}_near{n}"), lit(0.0))
            aggregates[f"_{m}_gaps{n}"] = count_if(f"_exists{n}") - count(
                f"_{m}_near{n}"
            )
            filled_sum = col(f"_{m}_sum{n}") + col(f"_{m}_gaps{n}") * col(f"_{m}_mean0")
            lag_means[f"_{m}_mean{n}"] = try_divide(filled_sum, col(f"_rows{n}"))

    measure_mean_columns = [f"_{m}_mean0" for m in measures]
    means_df = materialize(
        lagged_df.groupBy(*entity).agg(*alias_columns(aggregates)),
        "entity_means",
        settings,
    )
    means_df = fill_with_overall_mean(
        means_df, measure_mean_columns, "_rows"
    ).withColumns(lag_means)
    means_df = fill_with_overall_mean(means_df, list(lag_means), "_rows")
    return means_df.select(
        *entity, explode("_slices").alias("_slice"), *measure_mean_columns, *lag_means
    )

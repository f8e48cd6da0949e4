"""Compare point-in-time drop labels, as of shortly after each month, with the final labels.

Each report version is valid from its arrival until the next correction. A month's as-of view
depends only on that month and the previous three, so each version is replicated to four views and
filtered on its validity at each view's cutoff. This rebuilds all views in a single pass.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    lead,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from panelspark.functions.dates import month_start
from panelspark.functions.flags import decrease_flag
from panelspark.functions.names import Aliases
from panelspark.functions.numbers import positive_ratio
from panelspark.operators.balance import estimate_partition_count
from panelspark.operators.calendar import shift_months
from panelspark.operators.columns import union_all
from panelspark.plans.districts.panel import (
    build_district_panel,
    get_latest_reports,
    filter_valid_reports,
)
from panelspark.session import COPARTITIONED_JOIN_SETTINGS
from panelspark.sources.tables import read_aliases, read_table
from panelspark.sources.workspace import materialize
from panelspark.study import DISTRICT_MONTH, DOSE_INTERVAL, DROP_PCT, STUDY_PERIOD

_SECONDS_PER_DAY = 86_400


def build_report_versions(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of reports and corrections, valid from ``since`` to ``until``.

    Every version carries the original report's ``received_at``, or null if there is no original.
    """
    version_window = Window.partitionBy("report_id").orderBy(
        "issued_at", "correction_id"
    )
    text_columns = ("district", "remark")
    versions = union_all(
        [reports.drop(*text_columns), corrections.drop(*text_columns).distinct()]
    ).withColumns(
        {
            "since": coalesce("issued_at", "received_at"),
            "until": lead("issued_at").over(version_window),
            "received_at": F.max("received_at").over(version_window),
        }
    )
    return versions.filter(~col("withdrawn").eqNullSafe(True))


def build_as_of_view(versions: DataFrame, aliases: Aliases, days: int) -> DataFrame:
    """Compute each district-month's completion rate and change as of ``days`` days after month end."""
    next_month_start = add_months(month_start(col("year"), col("month")), 1)
    cutoff_day = unix_date(next_month_start).cast("long") + days
    cutoff = timestamp_seconds(cutoff_day * _SECONDS_PER_DAY)
    valid_at_cutoff = (col("since") <= cutoff) & coalesce(
        col("until") > cutoff, lit(True)
    )
    # If the original report has not arrived by the cutoff, use the correction's timestamp instead.
    arrival = when(col("received_at") <= cutoff, col("received_at")).otherwise(
        col("since")
    )

    def latest_doses(column: str, lag: int) -> Column:
        return max_by(column, when(col("lag") == lag, struct("arrival", "report_id")))

    rate = positive_ratio(
        latest_doses("rota2", 0), latest_doses("rota1", DOSE_INTERVAL)
    )
    previous_rate = positive_ratio(
        latest_doses("rota2", 1), latest_doses("rota1", DOSE_INTERVAL + 1)
    )
    valid_df = filter_valid_reports(
        _repartition_by_district(versions), aliases, keep=["since", "until"]
    )
    return (
        shift_months(valid_df, range(DOSE_INTERVAL + 2), "lag")
        .filter(STUDY_PERIOD.covers(col("year")) & valid_at_cutoff)
        .withColumn("arrival", arrival)
        .groupBy(*DISTRICT_MONTH)
        .agg(
            rate.alias("early_rate"),
            (positive_ratio(rate, previous_rate) - 1).alias("early_change"),
        )
    )


def drop_label_revisions(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compare drop labels as of ``days`` days after month end with the final labels.

    Each drop is ``confirmed`` (in both), ``withdrawn`` (early only) or ``revealed`` (final only).
    """
    aliases = read_aliases(spark, data_dir)
    tables = (
        read_table(spark, data_dir, name)
        for name in ("dose_reports", "dose_corrections")
    )
    versions = materialize(build_report_versions(*tables), "report_versions")
    current_df = _repartition_by_district(versions).filter(col("until").isNull())
    current_df = current_df.withColumn("received_at", coalesce("received_at", "since"))
    final_df = build_district_panel(
        get_latest_reports(current_df, aliases)
    ).withColumnsRenamed(
        {"completion_rate": "final_rate", "rate_change": "final_change"}
    )
    early_drop, final_drop = (
        decrease_flag(col(f"{view}_change"), DROP_PCT) == 1
        for view in ("early", "final")
    )
    outcome = (
        when(early_drop & final_drop, "confirmed")
        .when(early_drop, "withdrawn")
        .otherwise("revealed")
    )
    joined_df = build_as_of_view(versions, aliases, days).join(
        final_df, list(DISTRICT_MONTH), "full"
    )
    rate_columns = ("early_rate", "early_change", "final_rate", "final_change")
    drops = joined_df.filter(early_drop | final_drop).select(
        *DISTRICT_MONTH, outcome.alias("outcome"), *rate_columns
    )
    return materialize(drops, "label_revisions", COPARTITIONED_JOIN_SETTINGS)


def _repartition_by_district(versions: DataFrame) -> DataFrame:
    """Repartition by district; views are computed per district, so later steps reuse this shuffle."""
    return versions.repartition(estimate_partition_count(versions), "district_id")

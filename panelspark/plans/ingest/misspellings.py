"""Detect likely misspellings of province names to help maintain the alias table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, min_by, struct

from panelspark.functions.names import canonicalize_name
from panelspark.operators.near_names import fuzzy_match_names
from panelspark.plans.ingest.audit import province_spellings
from panelspark.sources.workspace import materialize


def province_alias_candidates(
    spark: SparkSession, data_dir: str, max_edits: int = 2, times_as_common: int = 10
) -> DataFrame:
    """Suggest corrections for rare province names by fuzzy matching against frequent ones.

    A candidate must be within ``max_edits`` edits and at least ``times_as_common`` times as
    frequent. Candidates are ranked by edit distance, then descending frequency, then code point
    order. Suggestions are only reported, never applied.

    A misspelled name gets its own calendar rows, with no weather or cyclone data. A typo can also
    prevent an alias from matching, so names are compared both with and without aliases applied.
    """
    spellings = province_spellings(spark, data_dir).dropna(subset="province")
    spellings = materialize(spellings, "spellings")
    row_count = F.sum(col("dose_rows") + col("weather_rows") + col("cyclone_rows"))
    frequencies = spellings.groupBy("province").agg(row_count.alias("uses"))
    variant = explode(array("province", canonicalize_name(col("raw_name"), []))).alias(
        "form"
    )
    variants = spellings.select("province", variant).distinct()
    variants = materialize(
        variants.join(frequencies.hint("merge"), "province"), "forms"
    )
    min_count, max_count = variants.agg(F.min("uses"), F.max("uses")).first()

    rare_df = variants.filter(col("uses") * times_as_common <= lit(max_count))
    common_df = variants.filter(col("uses") >= lit(min_count) * times_as_common)
    common_df = common_df.toDF("suggestion", "suggested_form", "suggestion_uses")
    is_frequent_enough = col("suggestion_uses") >= col("uses") * times_as_common
    candidates = (
        fuzzy_match_names(
            rare_df.select("form"), common_df.select("suggested_form"), max_edits
        )
        .join(rare_df.hint("merge"), "form")
        .join(common_df.hint("merge"), "suggested_form")
        .filter(is_frequent_enough & (col("province") != col("suggestion")))
        .groupBy("province", "uses", "suggestion", "suggestion_uses")
        .agg(F.min("distance").alias("distance"))
    )
    sort_key = struct("distance", -col("suggestion_uses"), "suggestion")
    best_match = min_by(struct("suggestion", "suggestion_uses", "distance"), sort_key)
    suggestions = candidates.groupBy("province", "uses").agg(
        best_match.alias("best"), count("*").alias("candidates")
    )
    return suggestions.select("province", "uses", "best.*", "candidates")

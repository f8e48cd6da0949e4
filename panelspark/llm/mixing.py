"""Mix sources to target weights by upsampling or downsampling each source's documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
floor(rate) times, plus once more if a seeded hash of its id is below the fractional part of the
rate. Only DataFrame functions are used, and the text of large sources is never shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from panelspark.llm.frames import join_skewed_groups, add_prefix_sum
from panelspark.sources.workspace import materialize


class MixConfig(NamedTuple):
    """Configuration for source mixing.

    ``weights`` is either a mapping by source, where unlisted sources get weight zero, or a sequence
    cycled over the sources in code point order, nulls last. The total budget, ``share`` times the
    corpus size, is split across sources by weight. Each target is capped at ``max_repeats`` times
    the source size, and the excess is redistributed to the other sources by weight.

    Sampling variance can leave a small source far from its target, so each source tries ``draws``
    seeds and uses the one whose total is closest. With one draw, this is plain independent
    Bernoulli sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    draws: int = 16


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample the rows of ``docs`` (``doc_id``, ``text``, ``source``) to match the configured mix.

    Sizes are word counts, split on ASCII whitespace; null or empty text counts as zero. Null is
    treated as a separate source. A source with no words has a zero target, so its rows are dropped.
    Duplicate rows are counted individually, and rows with the same id or a null id share one random
    value. All columns pass through unchanged, and empty input gives empty output. The result does
    not depend on row order or partitioning.
    """
    packed_df = docs.select(struct("*").alias("row"), "doc_id", "source")
    copies_df = _add_copy_counts(
        packed_df, _build_source_plan(_compute_doc_sizes(docs), config), config
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return copies_df.select("row", repeats).select("row.*")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the per-row sampling plan of ``mix_sources``, including the rows it would drop.

    The columns are ``doc_id``, ``source``, ``size``, ``copies``, and the ``source_size``,
    ``weight``, ``target`` and ``rate`` of the source.
    """
    sizes_df = _compute_doc_sizes(docs)
    return _add_copy_counts(
        sizes_df, _build_source_plan(sizes_df, config), config
    ).drop("rows", "draw")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    return materialize(
        docs.select("doc_id", "source", word_count.alias("size")), "sizes"
    )


def _add_copy_counts(df: DataFrame, plan_df: DataFrame, config: MixConfig) -> DataFrame:
    return join_skewed_groups(df, plan_df, ["source"]).withColumn(
        "copies", _sample_copy_count(col("draw"), config)
    )


def _sample_copy_count(draw: Column, config: MixConfig) -> Column:
    uniform = shiftrightunsigned(
        xxhash64("doc_id", lit(config.seed), draw), 11
    ) / float(2**53)
    base_copies = floor("rate")
    return base_copies + (uniform < col("rate") - base_copies).cast("long")


def _build_source_plan(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize one row per source with its target size, sampling rate and selected draw."""
    aggs = count("*").alias("rows"), F.sum("size").alias("source_size")
    sources_df = materialize(
        _assign_weights(sizes_df.groupBy("source").agg(*aggs), config.weights),
        "sources",
    )
    cap = col("source_size") * float(config.max_repeats)
    target = least(
        col("weight") * _solve_water_filling(sources_df, cap, config.share), cap
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates_df = sources_df.withColumns({"target": target, "rate": rate})

    def sampling_error(draw: int) -> Column:
        sampled_size = F.sum(col("size") * _sample_copy_count(lit(draw), config))
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), lit(draw).alias("draw")
        )

    best_draw = array_min(array(*map(sampling_error, range(config.draws))))["draw"]
    by_source = join_skewed_groups(sizes_df, rates_df, ["source"]).groupBy(
        *rates_df.columns
    )
    return materialize(by_source.agg(best_draw.alias("draw")), "mix")


def _assign_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = lit(list(weight_by_name)).cast("array<string>")
        lookup = try_element_at(
            map_from_arrays(names, lit(list(weight_by_name.values()))), "source"
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(lookup)
        return sources_df.withColumn("weight", coalesce(weight, lit(0.0)))
    ranked_df = add_prefix_sum(sources_df, [asc_nulls_last("source")], lit(1), "place")
    weight = lit(list(map(float, weights)))[(col("place") % len(weights)).cast("int")]
    return ranked_df.withColumn("weight", weight).drop("place")


def _solve_water_filling(sources_df: DataFrame, cap: Column, share: float) -> float:
    """Return the target size per unit of weight, raising it until no more sources hit their cap."""
    level = 0.0
    while True:
        is_capped = cap < level * col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level

"""Global suffix ordering for a corpus, implementing the DC3 algorithm with Spark sorts and joins.

Each suffix is a row, so data is spread evenly across tasks, and no hashing or Python UDFs are
needed. The trade-off is that every byte goes through several sorts, so ``repeats`` defaults to a
bucketed sort that gives the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    explode,
    expr,
    least,
    length,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)

from panelspark.llm.frames import (
    join_skewed_groups,
    text_key,
    add_prefix_sum,
    add_prefix_sums,
)
from panelspark.sources.workspace import materialize

_TRIPLE_COLUMNS = ["symbol0", "symbol1", "symbol2"]
_PIECE_BYTES = 1024


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``start`` and ``end`` of each window also found in a document with a lower id."""
    suffixes = materialize(_build_suffixes(docs, window), "suffixes")
    first_byte = conv(F.hex(substring("prefix", 1, 1)), 16, 10).cast("long")
    ranks = compute_suffix_ranks(
        suffixes.select("place", (first_byte + 1).alias("symbol")), window
    )
    full_windows = suffixes.filter(length("prefix") == window).join(ranks, "place")
    ordered = add_prefix_sum(full_windows, [col("rank"), col("place")], lit(1), "line")
    previous = ordered.select(col("line") + 1, "prefix").toDF("line", "previous")
    is_group_start = (
        (~col("prefix").eqNullSafe(col("previous"))).cast("int").alias("opens")
    )
    flagged = ordered.join(previous, "line", "left").select(
        "line", "doc_id", "key", "start", is_group_start
    )
    grouped = add_prefix_sum(flagged, [col("line")], col("opens"), "group")
    grouped = grouped.withColumn("group", col("group") + col("opens"))
    group_stats = grouped.groupBy("group").agg(
        count("*").alias("rows"), F.min("doc_id").alias("first")
    )
    repeated = join_skewed_groups(
        grouped, materialize(group_stats.filter("rows > 1"), "groups"), ["group"]
    )
    duplicates = repeated.filter(col("doc_id") > col("first"))
    return duplicates.select(
        "doc_id", "key", "start", (col("start") + window).alias("end")
    )


def compute_suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Return the suffix ``rank`` at each ``place`` of a string with a positive ``symbol`` per row.

    Positions are 0-based and ranks are 1-based. Only the first ``depth`` symbols are guaranteed to
    be compared: suffixes that tie on those may be ordered arbitrarily among themselves or share a
    rank. The number of recursion levels therefore depends on ``depth``, not on the string length.
    """
    size, position = symbols.count(), col("place")
    triples = materialize(_build_triples(symbols, "symbol", size + 1), "triples")
    # If the text ends on a complete mod-1 triple, the empty suffix is also sampled. Its rank acts
    # as a sentinel between the mod-1 and mod-2 halves of the reduced string.
    sample = triples.filter(
        (position % 3 == 1) | (position % 3 == 2) & (position < size)
    )
    triple_counts = sample.groupBy(*_TRIPLE_COLUMNS).agg(count("*").alias("rows"))
    triple_ranks = add_prefix_sum(
        triple_counts, list(map(col, _TRIPLE_COLUMNS)), col("rows"), "smaller"
    )
    triple_ranks = materialize(
        triple_ranks.withColumn("rank", col("smaller") + 1), "names"
    )
    ranks = join_skewed_groups(sample, triple_ranks, _TRIPLE_COLUMNS).select(
        "place", "rank"
    )
    if depth > 3 and not triple_ranks.filter("rows > 1").isEmpty():
        num_mod1 = lit((size + 2) // 3).cast("long")
        reduced = ranks.select(
            expr("place div 3") + (position % 3 - 1) * num_mod1, "rank"
        )
        reduced_ranks = compute_suffix_ranks(
            materialize(reduced.toDF("place", "symbol"), "named"), -(-depth // 3)
        )
        original_position = when(position < num_mod1, 3 * position + 1).otherwise(
            3 * (position - num_mod1) + 2
        )
        ranks = reduced_ranks.select(original_position.alias("place"), "rank")
    return _merge_nonsample_suffixes(
        triples.join(_build_triples(ranks, "rank", size), "place"), size
    )


def _merge_nonsample_suffixes(suffixes: DataFrame, size: int) -> DataFrame:
    """Merge the suffixes at positions 0 mod 3 with the ranked sample and return the final ranks.

    Any two suffixes can be compared by sample rank after advancing both by one or two symbols. The
    mod-0 suffixes are sorted once with the mod-1 and once with the mod-2 suffixes, and prefix sums
    count the rows that precede each row.
    """
    suffixes, residue = materialize(suffixes, "merging"), col("place") % 3
    indicators = {
        "remaining": (residue == 0).cast("int"),
        "sampled": (residue != 0).cast("int"),
    }

    def count_preceding(sample_residue: int, *sort_keys: str) -> DataFrame:
        order = list(map(col, [*sort_keys, "place"]))
        return add_prefix_sums(
            suffixes.filter(residue.isin(0, sample_residue)), order, indicators
        )

    nonsample_count = col("remaining")
    sample_count = col("sampled")
    sample_rank = when(
        residue != 0, col("rank0") + nonsample_count - int(size % 3 == 1)
    )
    with_mod1 = count_preceding(1, "symbol0", "rank1")
    with_mod2 = count_preceding(2, "symbol0", "symbol1", "rank2")
    partial_ranks = with_mod1.select(
        "place", sample_rank.otherwise(nonsample_count + sample_count + 1).alias("rank")
    )
    partial_ranks = partial_ranks.union(
        with_mod2.select("place", sample_rank.otherwise(sample_count))
    )
    return partial_ranks.groupBy("place").agg(F.sum("rank").alias("rank"))


def _build_triples(df: DataFrame, column: str, num_positions: int) -> DataFrame:
    """Return the value at each position below ``num_positions`` and the next two, 0 if missing."""
    step = explode(lit([0, 1, 2])).alias("step")
    shifted = df.select("*", step).withColumn("place", col("place") - col("step"))
    last_position = df.sparkSession.range(num_positions - 1, num_positions, 1, 1).toDF(
        "place"
    )
    padded = shifted.unionByName(last_position, allowMissingColumns=True)
    lead_columns = (
        F.max(when(col("step") == n, col(column)).otherwise(0)).alias(f"{column}{n}")
        for n in range(3)
    )
    return (
        padded.filter(col("place").between(0, num_positions - 1))
        .groupBy("place")
        .agg(*lead_columns)
    )


def _build_suffixes(docs: DataFrame, window: int) -> DataFrame:
    """Explode the concatenated texts into one row per byte.

    Each row has its global position (``place``), its offset within its text (``start``) and up to
    ``window`` bytes from that offset (``prefix``).
    """
    texts = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    ).select(
        col("doc_id").cast("long"), text_key().alias("key"), col("text").cast("binary")
    )
    starts = explode(sequence(lit(0), length("text") - 1, lit(_PIECE_BYTES)))
    chunk = substring("text", col("start") + 1, _PIECE_BYTES + window - 1)
    # Deduplicate, or the chunks of duplicate rows would interleave in the concatenated string.
    chunks = texts.withColumn("start", starts).withColumn("text", chunk).distinct()
    chunk_length = least(length("text"), lit(_PIECE_BYTES))
    step = col("step")
    with_offsets = add_prefix_sum(
        chunks, list(map(col, ["doc_id", "key", "start"])), chunk_length, "origin"
    )
    return with_offsets.withColumn(
        "step", explode(sequence(lit(0), chunk_length - 1))
    ).select(
        (col("origin") + step).alias("place"),
        "doc_id",
        "key",
        (col("start") + step).cast("long").alias("start"),
        substring("text", step + 1, window).alias("prefix"),
    )

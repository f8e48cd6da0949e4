"""Exact substring deduplication with suffix arrays: remove passages found in an earlier document.

Only suffixes that start with the same window need to be compared, so Spark partitions the suffixes
into bounded buckets that co-locate equal windows (``stretches``). Each bucket is sorted with the
difference-cover algorithm (``suffix_array``), and adjacent suffixes are compared byte for byte.
Hashes only determine partitioning, never whether two suffixes match.

A passage that is too frequent for one bucket is salted across several. Each of these buckets emits
its first occurrences, which are then deduplicated globally by their bytes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelspark.llm.arrays import (
    make_list_array,
    concat_ranges,
    find_run_starts,
    make_struct_array,
)
from panelspark.llm.frames import (
    MAX_BROADCAST_KEYS,
    join_skewed_groups,
    trigger_shuffle_cleanup,
    text_key,
)
from panelspark.llm.stretches import ANCHOR_BYTES, find_shared_stretches
from panelspark.llm.suffix_array import prefix_equals_previous, build_suffix_array
from panelspark.llm.suffix_order import find_repeated_windows
from panelspark.llm.texts import SPANS_SCHEMA, TextBatch, remove_spans, runs
from panelspark.sources.workspace import materialize

WINDOW_BYTES = 50
# Sorting needs about 100 bytes of memory per byte in the bucket.
BUCKET_BYTES = 1 << 19
# A skewed owner key gets at least one salt value per this many stretches.
_STRETCHES_PER_SALT = 2000
_TEXT_KEYS = ["doc_id", "key"]


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_bytes: int | None = BUCKET_BYTES,
    broadcast_spans: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Find repeated spans in the UTF-8 bytes of ``text`` and add ``spans`` and ``kept`` columns.

    A byte is repeated if it lies in a substring of ``window`` bytes that also occurs in a document
    with a smaller ``doc_id``. Matches are computed on the original input and never cross document
    boundaries. ``spans`` holds the sorted, maximal half-open ranges of repeated bytes. ``kept``
    holds the remaining bytes, which may be cut in the middle of a character. Existing columns with
    these names are overwritten.

    Null text is treated as empty. Repeats within a document or between rows with the same id are
    preserved. Rows with a null id are excluded from matching and keep their full text. Empty input
    gives empty output.

    ``bucket_bytes`` affects the execution plan but not the result. If None, all suffixes are sorted
    globally (``suffix_order``), which is much more expensive but supports windows under 32 bytes.
    Up to ``broadcast_spans`` spans are joined by broadcast; more require another shuffle of rows.
    """
    with_spans = _add_repeated_spans(
        docs.drop("spans", "kept"), window, bucket_bytes, broadcast_spans
    )
    kept_bytes = remove_spans(col("row.text"), col("spans"))
    return with_spans.select("row.*", "spans", kept_bytes.alias("kept"))


def remove_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    bucket_bytes: int | None = BUCKET_BYTES,
    broadcast_spans: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, respecting character boundaries.

    All rows are preserved, null text stays null, and other columns are unchanged.
    """
    text = col("row.text")
    deduped_text = remove_spans(text, col("spans"), whole_characters=True).cast(
        "string"
    )
    with_spans = _add_repeated_spans(
        docs, window, bucket_bytes, broadcast_spans
    ).withColumn("rest", deduped_text)
    row = col("row").withField("text", when(text.isNotNull(), col("rest")))
    return with_spans.select(row.alias("row")).select("row.*")


def _add_repeated_spans(
    docs: DataFrame, window: int, bucket_bytes: int | None, broadcast_spans: int
) -> DataFrame:
    if bucket_bytes is None:
        raw_spans = find_repeated_windows(docs, window)
    else:
        raw_spans = _find_spans_by_bucket(docs, window, bucket_bytes)
    spans = materialize(_merge_spans(raw_spans), "spans")
    use_broadcast = (spans.agg(F.sum(size("spans"))).first()[0] or 0) <= broadcast_spans

    keyed_docs = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), text_key().alias("key")
    )
    joined_df = keyed_docs.join(
        spans.hint("broadcast" if use_broadcast else "merge"), _TEXT_KEYS, "left"
    )
    return joined_df.select(
        "row", coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans")
    )


def _find_spans_by_bucket(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the ``start`` and ``end`` of each repeated span. Spans may overlap."""
    if window < ANCHOR_BYTES + 8:
        raise ValueError(f"a window needs at least {ANCHOR_BYTES + 8} bytes")
    stretches = materialize(find_shared_stretches(docs, window), "stretches")
    buckets = _group_into_buckets(stretches, bucket_bytes)
    trigger_shuffle_cleanup(docs.sparkSession)
    bucket_results = buckets.applyInArrow(
        lambda bucket: _find_bucket_repeats(bucket, window),
        f"doc_id long, key long, prefix binary, spans {SPANS_SCHEMA}",
    )
    bucket_results = materialize(bucket_results, "repeats")
    min_doc_id = F.min("doc_id").over(Window.partitionBy("prefix"))
    candidates = bucket_results.filter(col("prefix").isNotNull()).withColumn(
        "earliest", min_doc_id
    )
    cross_bucket_repeats = candidates.filter(col("doc_id") > col("earliest")).drop(
        "earliest"
    )
    repeats_df = bucket_results.filter(col("prefix").isNull()).unionByName(
        cross_bucket_repeats
    )
    return repeats_df.select(*_TEXT_KEYS, inline("spans"))


def _group_into_buckets(stretches: DataFrame, bucket_bytes: int) -> GroupedData:
    """Hash-partition stretches by ``owner``, salting owners that exceed the bucket size."""
    load_factor = (F.sum(length("data")) / bucket_bytes).alias("load")
    owner_stats = stretches.groupBy("owner").agg(count("*").alias("rows"), load_factor)
    owner_stats = materialize(owner_stats, "owners")
    parallelism = stretches.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(2 * (owner_stats.agg(F.sum("load")).first()[0] or 0)), 2 * parallelism
    )
    joined_df = join_skewed_groups(
        stretches, owner_stats.filter("load > 1"), ["owner"], "left"
    )
    num_salts = ceil(greatest("load", col("rows") / _STRETCHES_PER_SALT))
    salt = pmod(xxhash64(*_TEXT_KEYS, "start"), num_salts)
    bucketed_df = joined_df.select(
        pmod(xxhash64("owner", salt), lit(num_buckets)).alias("bucket"),
        col("load").isNotNull().alias("salted"),
        *_TEXT_KEYS,
        "start",
        "data",
    )
    # Suffix sorting is expensive per byte, so use smaller partitions than Spark would choose.
    return bucketed_df.repartition(
        max(num_buckets // 16, parallelism), "bucket"
    ).groupBy("bucket")


def _find_bucket_repeats(bucket: pa.Table, window: int) -> pa.Table:
    """Return a bucket's repeated spans and first occurrences of salted windows, by ``prefix``."""
    texts = TextBatch.of(bucket["data"])
    lengths = np.diff(texts.offsets)
    doc_ids = bucket["doc_id"].to_numpy()
    keys = bucket["key"].to_numpy()
    offset_shifts = bucket["start"].to_numpy() - texts.offsets[:-1]
    byte_to_stretch = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    has_full_window = np.ones(len(texts.data), bool)
    has_full_window[
        concat_ranges(texts.offsets[1:] - window + 1, np.full(len(texts), window - 1))
    ] = False

    suffixes = build_suffix_array(texts.data.astype(np.int32) + 1)
    suffixes = np.compress(has_full_window[suffixes], suffixes)
    suffix_stretches = byte_to_stretch[suffixes]
    is_group_start = ~prefix_equals_previous(texts.data, suffixes, window)
    group_ids = np.cumsum(is_group_start) - 1
    suffix_doc_ids = doc_ids[suffix_stretches]
    is_repeat = (
        suffix_doc_ids
        > np.minimum.reduceat(suffix_doc_ids, np.flatnonzero(is_group_start))[group_ids]
    )

    def build_span_table(
        starts: np.ndarray, ends: np.ndarray, row_starts: np.ndarray, prefix: pa.Array
    ) -> pa.Table:
        stretch_ids = byte_to_stretch[starts]
        spans = make_struct_array(
            start=starts + offset_shifts[stretch_ids],
            end=ends + offset_shifts[stretch_ids],
        )
        span_lists = make_list_array(spans, np.append(row_starts, len(starts)))
        columns = [
            doc_ids[stretch_ids[row_starts]],
            keys[stretch_ids[row_starts]],
            prefix,
            span_lists,
        ]
        return pa.table(columns, [*_TEXT_KEYS, "prefix", "spans"])

    repeat_mask = np.zeros(len(texts.data), bool)
    repeat_mask[suffixes] = is_repeat
    starts, stops = runs(repeat_mask, texts.offsets)
    row_starts = find_run_starts(byte_to_stretch[starts])
    confirmed_repeats = build_span_table(
        starts, stops + window - 1, row_starts, pa.nulls(len(row_starts), pa.binary())
    )

    candidates = np.flatnonzero(
        ~is_repeat & bucket["salted"].to_numpy()[suffix_stretches]
    )
    starts, row_starts = suffixes[candidates], find_run_starts(
        group_ids[candidates], keys[suffix_stretches[candidates]]
    )
    prefixes = np.lib.stride_tricks.sliding_window_view(texts.data, window)[
        starts[row_starts]
    ]
    prefixes = TextBatch(
        prefixes.ravel(), window * np.arange(len(row_starts) + 1)
    ).to_arrow()
    return pa.concat_tables(
        [
            confirmed_repeats,
            build_span_table(starts, starts + window, row_starts, prefixes),
        ]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per text."""
    window_spec = Window.partitionBy(*_TEXT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(col("start") <= prev_max_end, None).otherwise(col("start"))
    islands = spans.withColumn("opens", island_start).withColumn(
        "start", F.max("opens").over(window_spec)
    )
    merged = islands.groupBy(*_TEXT_KEYS, "start").agg(F.max("end").alias("end"))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy(*_TEXT_KEYS).agg(sorted_spans.alias("spans"))

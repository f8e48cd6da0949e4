"""Detect benchmark contamination in training texts using a broadcast hash set of word n-grams.

The corpus is scanned without a shuffle. A hash match on an n-gram (a "window") is only a candidate:
its words are compared with the benchmark's to rule out collisions.

If the benchmark is too large to broadcast, a Bloom filter of bounded size is broadcast instead. The
few windows that pass the filter are then verified by a join with the benchmark windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from panelspark.llm.arrays import (
    HashSet,
    make_list_array,
    list_parts,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
    segment_sums,
    hash_windows,
)
from panelspark.llm.bloom import BloomFilter
from panelspark.llm.frames import share
from panelspark.llm.texts import (
    SPANS_SCHEMA,
    TextBatch,
    WordBatch,
    ranges_to_mask,
    remove_spans,
    apply_text_udf,
    runs,
)
from panelspark.sources.workspace import materialize

WINDOW_WORDS = 10
# Maximum benchmark size to broadcast in full. Its index is about ten times as large.
BROADCAST_BYTES = 8 << 20
_HITS_SCHEMA = f"n_words long, n_hit long, spans {SPANS_SCHEMA}"
_WINDOWS_SCHEMA = "array<struct<first: long, length: long, hash: long, words: binary>>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap of its ``text`` and the benchmark (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is any
    ``window`` consecutive words of a benchmark item, or the entire item if it is shorter. A word is
    a hit if it lies within an occurrence of a window. Adds ``n_words``, ``n_hit``, ``spans`` (byte
    ranges of consecutive hits) and ``item_ids`` (distinct, as sorted strings), replacing any columns
    with the same names. A benchmark larger than ``broadcast_bytes`` gives the same result in two
    scans, regardless of its size, and only candidate rows are materialized and shuffled.

    Null and empty texts have no words, in either input. Rows are evaluated independently, including
    duplicates, and ``doc_id`` is ignored. Items with the same id count as one; an item with a null
    id produces hits but is omitted from ``item_ids``. An empty benchmark produces no hits. Very long
    texts are processed in full and need about twenty times their size in memory.
    """
    scanned_df = _scan_for_contamination(docs_df, benchmark_df, window, broadcast_bytes)
    result_cols = ["n_words", "n_hit", "spans", "item_ids"]
    return scanned_df.withColumn("row", col("row").dropFields(*result_cols)).select(
        "row.*", *result_cols
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **settings: int
) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, with columns unchanged."""
    return (
        _scan_for_contamination(docs_df, benchmark_df, **settings)
        .filter(col("n_hit") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, **settings: int
) -> DataFrame:
    """Remove the ``find_contamination`` spans from ``text``, preserving all rows and null texts."""
    text = col("row.text")
    clean_text = when(text.isNotNull(), remove_spans(text, col("spans")).cast("string"))
    scanned_df = _scan_for_contamination(docs_df, benchmark_df, **settings).withColumn(
        "clean", clean_text
    )
    return scanned_df.select(
        col("row").withField("text", col("clean")).alias("row")
    ).select("row.*")


@dataclass(frozen=True)
class WindowIndex:
    """Inverted index from distinct windows to benchmark items, sorted by ``hashes``.

    Window ``w`` consists of ``lengths[w]`` entries of ``words`` starting at ``firsts[w]``, and
    occurs in the items ``owners[owner_offsets[w]:owner_offsets[w + 1]]``.
    """

    item_ids: pa.Array
    words: pa.Array
    hashes: HashSet
    firsts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: list[int]
    owners: np.ndarray
    owner_offsets: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes | None]], window: int) -> Self:
        """Build an index from ``(item_id, text)`` pairs."""
        words = WordBatch.of(
            TextBatch.of(pa.array([text for _, text in items], pa.large_binary()))
        )
        tokens, (starts, lengths, hashes) = words.spellings(), _build_item_windows(
            words, window
        )
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        lengths = lengths[order]
        candidates = np.flatnonzero(
            (hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1])
        )
        is_duplicate = _word_sequences_equal(
            tokens,
            starts[candidates],
            tokens,
            starts[candidates + 1],
            lengths[candidates],
        )
        unique_indices = np.delete(np.arange(len(starts)), candidates[is_duplicate] + 1)
        return cls(
            pa.array([item_id for item_id, _ in items], pa.string()),
            tokens,
            HashSet(hashes[unique_indices]),
            starts[unique_indices],
            lengths[unique_indices],
            np.unique(lengths).tolist(),
            words.text_numbers()[starts],
            np.append(unique_indices, len(starts)),
        )

    def occurrences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of each verified match."""
        word_hashes = words.hashes()
        candidates = [
            self.hashes.find(hash_windows(word_hashes, n))
            for n in self.distinct_lengths
        ]
        positions, window_indices = np.hstack(
            [np.zeros((2, 0), np.int64), *map(np.array, candidates)]
        )
        if not len(positions):
            return positions, window_indices
        in_bounds = words.remaining()[positions] >= self.lengths[window_indices]
        positions = positions[in_bounds]
        window_indices = window_indices[in_bounds]
        starts = self.firsts[window_indices]
        lengths = self.lengths[window_indices]
        is_match = _word_sequences_equal(
            words.spellings(), positions, self.words, starts, lengths
        )
        return positions[is_match], window_indices[is_match]

    def items_by_text(
        self, text_indices: np.ndarray, window_indices: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return, for each text, the ids of the items whose windows occur in it."""
        packed_pairs = np.unique(text_indices << 32 | window_indices)
        text_indices, window_indices = np.divmod(packed_pairs, 1 << 32)
        counts = (
            self.owner_offsets[window_indices + 1] - self.owner_offsets[window_indices]
        )
        item_indices = self.owners[
            concat_ranges(self.owner_offsets[window_indices], counts)
        ]
        text_indices, item_indices = np.divmod(
            np.unique(np.repeat(text_indices, counts) << 32 | item_indices), 1 << 32
        )
        return make_list_array(
            self.item_ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(n_texts + 1)),
        )


def _scan_for_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its contamination columns."""
    rows = docs_df.select(struct("*").alias("row"))
    items = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    items = items.filter(F.length("text") > 0)
    item_bytes = F.length("text") + coalesce(octet_length("item_id"), lit(0))
    can_broadcast = (items.agg(F.sum(item_bytes)).first()[0] or 0) <= broadcast_bytes
    return (_scan_with_index if can_broadcast else _scan_with_bloom_filter)(
        rows, items, window
    )


def _scan_with_index(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index = share(rows.sparkSession, WindowIndex.of(items.collect(), window))

    def scan_batch(texts: TextBatch) -> pa.Array:
        words = WordBatch.of(texts)
        positions, window_indices = index.value.occurrences(words)
        hit_columns = _build_hit_columns(
            texts, words, positions, index.value.lengths[window_indices]
        )
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        item_ids = index.value.items_by_text(text_indices, window_indices, len(texts))
        return make_struct_array(**hit_columns, item_ids=item_ids)

    scan_result = apply_text_udf(
        scan_batch, f"{_HITS_SCHEMA}, item_ids array<string>", col("row.text")
    )
    item_ids = sort_array(array_compact(array_distinct("item_ids")))
    return (
        rows.withColumn("found", scan_result)
        .select("row", "found.*")
        .withColumn("item_ids", item_ids)
    )


def _scan_with_bloom_filter(
    rows: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    def extract_windows(texts: TextBatch) -> pa.Array:
        words = WordBatch.of(texts)
        return _build_window_structs(words, *_build_item_windows(words, window))

    item_windows_df = items.withColumn(
        "windows", apply_text_udf(extract_windows, _WINDOWS_SCHEMA, col("text"))
    )
    windows_df = (
        item_windows_df.select("item_id", inline("windows")).drop("first").distinct()
    )
    windows_df = materialize(windows_df, "benchmark_windows")
    lengths = [row.length for row in windows_df.select("length").distinct().collect()]
    scanned_df = _add_candidate_windows(
        rows, share(rows.sparkSession, BloomFilter.of(windows_df)), lengths
    )

    candidates_df = scanned_df.filter("size(leads) > 0").withColumn(
        "place", monotonically_increasing_id()
    )
    verified_df = _verify_by_join(materialize(candidates_df, "suspects"), windows_df)
    no_hit_defaults = {
        "n_hit": lit(0),
        "spans": array().cast(SPANS_SCHEMA),
        "item_ids": array(),
    }
    return verified_df.unionByName(
        scanned_df.filter("size(leads) = 0").drop("leads").withColumns(no_hit_defaults)
    )


def _add_candidate_windows(
    rows: DataFrame, bloom_filter: Broadcast, lengths: Sequence[int]
) -> DataFrame:
    """Add ``n_words`` and ``leads``, the windows of the given lengths that pass the Bloom filter."""

    def find_candidates(texts: TextBatch) -> pa.Array:
        words = WordBatch.of(texts)
        word_hashes = words.hashes()
        remaining = words.remaining()
        candidates_by_length = []
        for length in lengths:
            hashes = hash_windows(word_hashes, length)
            starts = bloom_filter.value.passing(hashes)
            starts = starts[remaining[starts] >= length]
            candidates_by_length.append(
                [starts, np.full(len(starts), length), hashes[starts].view(np.int64)]
            )
        candidates = np.hstack([np.zeros((3, 0), np.int64), *candidates_by_length])
        sorted_candidates = candidates.take(np.argsort(candidates[0]), axis=1)
        return make_struct_array(
            n_words=np.diff(words.offsets),
            leads=_build_window_structs(words, *sorted_candidates),
        )

    scan_result = apply_text_udf(
        find_candidates, f"n_words long, leads {_WINDOWS_SCHEMA}", col("row.text")
    )
    return rows.withColumn("found", scan_result).select("row", "found.*")


def _verify_by_join(candidates_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Compute hits for materialized candidate rows by joining their windows to the benchmark's."""

    def summarize_matches(texts: TextBatch, matches: pa.Array) -> pa.Array:
        words, (match_structs, offsets) = WordBatch.of(texts), list_parts(matches)
        starts, lengths = (field.to_numpy() for field in match_structs.flatten())
        starts = starts + np.repeat(words.offsets[:-1], np.diff(offsets))
        return make_struct_array(**_build_hit_columns(texts, words, starts, lengths))

    # Both join sides read directly from a shuffle, so Spark can split skewed window keys.
    candidate_windows_df = candidates_df.select("place", inline("leads"))
    matched_df = candidate_windows_df.join(
        windows_df.select("words", "item_id").hint("merge"), "words"
    )
    row_matches_df = matched_df.groupBy("place").agg(
        collect_set(struct("first", "length")).alias("matches"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hits = apply_text_udf(
        summarize_matches, _HITS_SCHEMA, col("row.text"), col("matches")
    )
    verified_df = candidates_df.join(row_matches_df, "place", "left").withColumn(
        "found", hits
    )
    return verified_df.select(
        "row", "found.*", coalesce("item_ids", array()).alias("item_ids")
    )


def _build_item_windows(
    words: WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, length and hash of every item window, ordered by position."""
    lengths = np.minimum(np.diff(words.offsets), window)[words.text_numbers()]
    starts = np.flatnonzero(words.remaining() >= lengths)
    word_hashes = words.hashes()
    lengths = lengths[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for length in np.unique(lengths).tolist():
        mask = lengths == length
        hashes[mask] = hash_windows(word_hashes, length)[starts[mask]]
    return starts, lengths, hashes


def _build_window_structs(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    """Build a ``_WINDOWS_SCHEMA`` array per text; ``starts`` are ascending batch word indices."""
    offsets = np.searchsorted(starts, words.offsets)
    window_tokens = make_list_array(
        words.spellings().take(concat_ranges(starts, lengths)),
        lengths_to_offsets(lengths),
    )
    windows = make_struct_array(
        first=starts - np.repeat(words.offsets[:-1], np.diff(offsets)),
        length=lengths,
        hash=hashes.view(np.int64),
        words=pc.binary_join(window_tokens, b" "),
    )
    return make_list_array(windows, offsets)


def _build_hit_columns(
    texts: TextBatch, words: WordBatch, places: np.ndarray, lengths: np.ndarray
) -> dict:
    """Build the ``_HITS_SCHEMA`` columns for verified windows at batch word indices ``places``."""
    run_starts, run_stops = runs(
        ranges_to_mask(len(words.starts), places, places + lengths), words.offsets
    )
    run_offsets = np.searchsorted(run_starts, words.offsets)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(run_offsets))
    span_starts = words.starts[run_starts] - text_starts
    span_ends = words.ends[run_stops - 1] - text_starts
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": segment_sums(run_stops - run_starts, run_offsets),
        "spans": make_list_array(
            make_struct_array(start=span_starts, end=span_ends), run_offsets
        ),
    }


def _word_sequences_equal(
    words: pa.Array,
    starts: np.ndarray,
    other_words: pa.Array,
    other_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of equal-length word sequences matches exactly."""
    mismatches = pc.not_equal(
        words.take(concat_ranges(starts, lengths)),
        other_words.take(concat_ranges(other_starts, lengths)),
    )
    return (
        segment_sums(
            mismatches.to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )
        == 0
    )

"""Detect periodic runs: word-for-word repetition typical of spam and looping text generators.

Adjacent suffixes in the suffix array are merged in descending order of longest common prefix (LCP),
as in Kruskal's algorithm. Each component keeps its positions sorted. When a merge at LCP L makes
two positions adjacent at a distance q <= L, the words starting at the first position have minimal
period q for exactly q + L words. This is a run if the preceding word breaks the period, and every
run is found exactly once.

Texts are processed independently, so no shuffle is needed.
"""

import math
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelspark.llm.arrays import (
    HashSet,
    make_list_array,
    mix64,
    lengths_to_offsets,
    make_struct_array,
    hash_windows,
)
from panelspark.llm.suffix_array import build_suffix_array
from panelspark.llm.texts import TextBatch, ranges_to_mask, apply_text_udf, runs

_RESULT_SCHEMA = """struct<
    n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: binary
>"""
_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_BLOCK = 512


def find_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find periodic runs in ``text`` and add the ``n_words``, ``runs`` and ``collapsed`` columns.

    Words are split on ASCII whitespace and indexed from 0. A run is a span whose minimal ``period``
    cannot be extended in either direction, with a ``length`` of at least ``min_length`` words and
    ``min_repeats`` periods. Runs are sorted by ``start``, then period, and may overlap.
    ``collapsed`` drops every word after the first period of any run and joins the remaining words
    with single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. Every row is preserved
    and processed independently, so duplicate rows and null ids have no effect, and empty input
    gives empty output. Existing columns with the three output names are overwritten. Texts are
    never truncated: the search takes O(n log^2 n) time and about 20x the text size in memory, or
    100x for a fully repetitive text.
    """
    if min_length < 2 or min_repeats < 2:
        raise ValueError("a run has at least two words and two periods")

    def process_batch(texts: TextBatch) -> pa.Array:
        words, offsets = _split_words(texts)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        symbols = text_indices << 32 | words.dictionary_encode().indices.to_numpy()
        start, period, length = _find_runs(symbols, min_length, min_repeats)
        run_structs = make_struct_array(
            start=start - offsets[text_indices[start]], length=length, period=period
        )
        keep_mask = ~ranges_to_mask(len(words), start + period, start + length)
        kept_words = make_list_array(
            words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
        )
        return make_struct_array(
            n_words=np.diff(offsets),
            runs=make_list_array(run_structs, np.searchsorted(start, offsets)),
            collapsed=pc.binary_join(kept_words, b" "),
        )

    runs_df = docs.withColumn(
        "runs", apply_text_udf(process_batch, _RESULT_SCHEMA, col("text"))
    )
    fields = {name: col("runs")[name] for name in ("runs", "n_words", "collapsed")}
    return runs_df.withColumns(
        fields | {"collapsed": fields["collapsed"].cast("string")}
    )


def _split_words(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in the batch and each text's offset into it."""
    in_word = np.frombuffer(texts.data.tobytes().translate(_IS_WORD_BYTE), bool)
    starts, ends = runs(in_word, texts.offsets)
    words = TextBatch(texts.data[in_word], lengths_to_offsets(ends - starts)).to_arrow()
    return words, np.searchsorted(starts, texts.offsets)


def _find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the starts, periods and lengths of the sorted runs. Texts must not share symbols."""
    # A run is at least this much longer than its period, so shorter common prefixes can be ignored.
    min_lcp = math.ceil(min_length * (min_repeats - 1) / min_repeats)
    positions, sequence = _compact_to_repeats(symbols, min_lcp)
    suffix_array = build_suffix_array(sequence).tolist()
    sequence = [*sequence.tolist(), 0]
    found_runs = [
        (positions[start], period, length)
        for start, period, length in _find_run_seeds(
            suffix_array, _build_lcp_array(sequence, suffix_array), min_lcp
        )
        if sequence[start - 1] != sequence[start + period - 1]
        and length >= max(min_length, min_repeats * period)
    ]
    return np.array(sorted(found_runs), np.int64).reshape(-1, 3).T.copy()


def _compact_to_repeats(
    symbols: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Shorten the sequence while preserving common prefixes of at least ``window`` symbols.

    Return the original positions and the compacted sequence. Each gap between repeated windows is
    replaced by one unique symbol. Hash collisions only make the result longer.
    """
    hashes = hash_windows(mix64(symbols.view(np.uint64)), window)
    sorted_hashes = np.sort(hashes)
    repeat_starts, _ = HashSet(
        np.unique(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    ).find(hashes)
    in_repeat = ranges_to_mask(len(symbols), repeat_starts, repeat_starts + window)
    positions = np.flatnonzero(in_repeat | np.roll(in_repeat, 1))
    _, dense_ids = np.unique(
        np.where(in_repeat[positions], symbols[positions], ~positions),
        return_inverse=True,
    )
    return positions, dense_ids + 1


def _build_lcp_array(sequence: list[int], suffix_array: list[int]) -> np.ndarray:
    """Build the LCP array (Kasai et al., 2001). ``sequence`` must end with the sentinel 0."""
    lcp, length = [0] * len(suffix_array), 0
    for start, rank in enumerate(np.argsort(suffix_array).tolist()):
        prev_start = suffix_array[rank - 1] if rank else len(suffix_array)
        length = max(length - 1, 0) if rank else 0
        while sequence[start + length] == sequence[prev_start + length]:
            length += 1
        lcp[rank] = length
    return np.array(lcp, np.int64)


def _find_run_seeds(
    suffix_array: list[int], lcp: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, minimal period and length of each periodic span found by a merge."""
    edges = np.flatnonzero(lcp >= min_lcp)
    edges = edges[np.argsort(-lcp[edges], kind="stable")]
    components: list[_SortedPositions | None] = [None] * len(suffix_array)
    for rank, prefix_len in zip(edges.tolist(), lcp[edges].tolist()):
        left = suffix_array[rank - 1]
        right = suffix_array[rank]
        small = components[left] = components[left] or _SortedPositions(left)
        large = components[right] = components[right] or _SortedPositions(right)
        if small.size > large.size:
            small, large = large, small
        # Insert in descending order so that a later insertion cannot split a reported pair.
        last_inserted = None
        for block in reversed(small.blocks):
            for position in reversed(block):
                prev_pos, next_pos = large.add(position)
                if position - prev_pos <= prefix_len:
                    yield prev_pos, position - prev_pos, position - prev_pos + prefix_len
                if next_pos - position <= prefix_len and next_pos != last_inserted:
                    yield position, next_pos - position, next_pos - position + prefix_len
                components[position], last_inserted = large, position


class _SortedPositions:
    """A sorted set stored in small blocks so that each insertion shifts few elements."""

    __slots__ = ("blocks", "bounds", "size")

    def __init__(self, position: int):
        self.blocks = [[position]]
        self.bounds = [math.inf]
        self.size = 1

    def add(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor and successor (-inf or inf if missing)."""
        block_index = bisect(self.bounds, position)
        block = self.blocks[block_index]
        index = bisect(block, position)
        prev_pos = block[index - 1] if index else -math.inf
        next_pos = block[index] if index < len(block) else self.bounds[block_index]
        block.insert(index, position)
        self.size += 1
        if len(block) == 2 * _BLOCK:
            self.blocks[block_index : block_index + 1] = block[:_BLOCK], block[_BLOCK:]
            self.bounds.insert(block_index, block[_BLOCK])
        return prev_pos, next_pos

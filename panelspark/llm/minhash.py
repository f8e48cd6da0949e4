"""Shingling, MinHash sketches, LSH candidate generation and exact Jaccard verification."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from panelspark.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    make_struct_array,
    segment_sums,
    hash_windows,
)
from panelspark.llm.texts import TextBatch, WordBatch

# Each LSH band packs four 16-bit MinHash values into one long. A pair with similarity 0.8 shares no
# band with probability (1 - 0.8^4)^32, which is 5e-8.
BANDS, VALUES = 32, 128
VALUES_PER_STEP = 32
SKETCH_SCHEMA = "high long, low long, size long, bands array<long>"
_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, VALUES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MAX_BUFFER_WORDS = 1 << 20


def hash_shingles(texts: TextBatch, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``shingle_size``-word shingles, and each text's offset into them.

    A text with fewer words yields a single shingle, as does a non-empty text with no words.
    """
    words = WordBatch.of(texts)
    word_hashes = words.hashes()
    n_words = np.diff(words.offsets)
    n_bytes = np.diff(texts.offsets)
    counts = np.maximum(n_words - shingle_size + 1, n_bytes > 0)
    offsets = lengths_to_offsets(counts)
    hashes = np.zeros(offsets[-1], np.uint64)
    has_window = n_words >= shingle_size
    windows = hash_windows(word_hashes, shingle_size)[
        concat_ranges(words.offsets[:-1][has_window], counts[has_window])
    ]
    hashes[concat_ranges(offsets[:-1][has_window], counts[has_window])] = windows
    for mask, values, value_offsets in (
        (~has_window & (n_words > 0), word_hashes, words.offsets),
        ((n_words == 0) & (n_bytes > 0), texts.data, texts.offsets),
    ):
        sizes = np.diff(value_offsets)[mask]
        positions = concat_ranges(np.ones_like(sizes), sizes).view(np.uint64)
        terms = mix64(
            values[concat_ranges(value_offsets[:-1][mask], sizes)]
            + GOLDEN_RATIO_64 * positions
        )
        hashes[offsets[:-1][mask]] = segment_sums(terms, lengths_to_offsets(sizes))
    return mix64(hashes), offsets


def compute_sketches(texts: TextBatch, shingle_size: int) -> pa.Array:
    """Return a ``SKETCH_SCHEMA`` struct per text: 128-bit shingle hash, shingle count and bands."""
    hashes, offsets = hash_shingles(texts, shingle_size)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = (hashes >> 32).astype(np.uint32) | 1
    starts = offsets[non_empty]
    signatures = np.zeros((len(texts), VALUES), np.uint16)
    min_hashes = [
        np.minimum.reduceat(hashes32 * multiplier, starts)
        for multiplier in _PERMUTATION_MULTIPLIERS
    ]
    signatures[non_empty] = np.transpose(min_hashes) >> 1
    return make_struct_array(
        high=segment_sums(hashes, offsets).view(np.int64),
        low=segment_sums(mix64(hashes), offsets).view(np.int64),
        size=np.diff(offsets),
        bands=make_list_array(
            signatures.view(np.int64).ravel(), BANDS * np.arange(len(texts) + 1)
        ),
    )


def build_shingle_sets(texts: TextBatch, shingle_size: int) -> pa.Array:
    """Return each text's distinct shingle hashes, serialized as binary."""
    hashes, offsets = hash_shingles(texts, shingle_size)
    sorted_hashes = map(np.sort, np.split(hashes, offsets[1:-1]))
    return pa.array(
        [row[find_run_starts(row)].tobytes() for row in sorted_hashes], pa.binary()
    )


def similarity_posterior(matches: int, num_compared: int, threshold: float) -> float:
    """Return the posterior probability that similarity meets the threshold, under a uniform prior.

    This is the upper tail of Beta(matches + 1, num_compared - matches + 1), as a binomial sum.
    """
    n, p = num_compared + 1, threshold
    return math.fsum(
        math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(matches + 1)
    )


def compute_min_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum match count per pruning step whose posterior is at least ``tolerance``."""
    return [
        next(
            (m for m in range(n) if similarity_posterior(m, n, threshold) >= tolerance),
            n,
        )
        for n in range(VALUES_PER_STEP, VALUES + 1, VALUES_PER_STEP)
    ]


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, is_self_join: bool, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs from two sketch blocks that share a band and pass Bayesian pruning."""
    collisions = (left[:, None] == right).any(axis=2)
    left_idx, right_idx = np.nonzero(
        np.triu(collisions, 1) if is_self_join else collisions
    )
    step_shape = (-1, len(min_matches), VALUES_PER_STEP)
    left = left.view(np.uint16).reshape(step_shape)
    right = right.view(np.uint16).reshape(step_shape)
    matches = np.zeros(len(left_idx), np.int64)
    for step, min_count in enumerate(min_matches):
        matches += np.count_nonzero(
            left[left_idx, step] == right[right_idx, step], axis=1
        )
        keep_mask = matches >= min_count
        left_idx = left_idx[keep_mask]
        right_idx = right_idx[keep_mask]
        matches = matches[keep_mask]
    return left_idx, right_idx


def meets_jaccard_threshold(
    shingle_sets: TextBatch,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the shingle set pairs whose exact Jaccard similarity meets the threshold.

    Each set is encoded as a bitset over the shingles that occur in more than one set.
    """
    shingles = shingle_sets.data.view(np.uint64)
    sizes = np.diff(shingle_sets.offsets) // 8
    order = np.argsort(shingles)
    counts = np.diff(find_run_starts(shingles[order]), append=len(order))
    set_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(counts > 1, counts)]
    ]
    shared_counts = counts[counts > 1]
    bit_idx = np.repeat(np.arange(len(shared_counts), dtype=np.uint64), shared_counts)
    bitsets = np.zeros((len(shingle_sets), len(shared_counts) // 64 + 1), np.uint64)
    np.add.at(bitsets, (set_idx, bit_idx >> 6), 1 << (bit_idx & 63))

    intersection = np.zeros(len(left_idx), np.int64)
    chunk_size = _MAX_BUFFER_WORDS // bitsets.shape[1] + 1
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection[chunk] = np.bitwise_count(
            bitsets[left_idx[chunk]] & bitsets[right_idx[chunk]]
        ).sum(axis=1)
    union = sizes[left_idx] + sizes[right_idx] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator

"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from panelspark.llm.arrays import read_uint64_windows


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Symbols must be positive."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int32)], dtype=np.int32)
    return _merge_nonsample_suffixes(text, _sort_sample_suffixes(text))


def prefix_equals_previous(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each sorted suffix whose first ``length`` bytes equal those of the previous suffix."""
    windows = read_uint64_windows(data)
    is_equal = np.arange(len(starts)) > 0
    for offset in {*range(0, length - 8, 8), length - 8}:
        prefix = windows[offset:][starts]
        is_equal[1:] &= prefix[1:] == prefix[:-1]
    return is_equal


def _sort_sample_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 mod 3 by ranking their triples, recursing on ties.

    If the text ends on a complete mod-1 triple, the empty suffix is also sampled. Its rank acts as
    a sentinel between the mod-1 and mod-2 halves of the reduced string.
    """
    size = len(text) - 3
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    ranks = _dense_rank(
        _pack_sort_keys(text[sample], text[1:][sample], text[2:][sample])
    )
    return sample[
        _argsort(ranks) if ranks.max() == len(ranks) else build_suffix_array(ranks)
    ]


def _merge_nonsample_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes at positions 0 mod 3 into the sorted sample.

    Any two suffixes can be compared by sample rank after advancing both by one or two symbols.
    """
    size = len(text) - 3
    rank = np.zeros(len(text), np.int32)
    rank[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)
    is_mod1 = sample - sample // 3 * 3 == 1
    mod1 = np.compress(is_mod1, sample)
    mod2 = np.compress(~is_mod1, sample)
    mod0 = mod1 - 1
    mod0 = mod0[_argsort(text[mod0])]
    if sample[0] == size:
        sample, mod1 = sample[1:], mod1[1:]

    def count_smaller(suffixes: np.ndarray, *columns: np.ndarray) -> np.ndarray:
        combined = np.concatenate([suffixes, mod0])
        keys = _pack_sort_keys(*(column[combined] for column in columns))
        return np.searchsorted(keys[: len(suffixes)], keys[len(suffixes) :])

    positions = count_smaller(mod1, text, rank[1:]) + count_smaller(
        mod2, text, text[1:], rank[2:]
    )
    positions += np.arange(len(mod0))
    merged = np.empty(size, np.int64)
    is_sample = np.ones(size, bool)
    merged[positions], is_sample[positions] = mod0, False
    merged[np.flatnonzero(is_sample)] = sample
    return merged


def _pack_sort_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one int64 key per row, preserving lexicographic order."""
    keys = first_column.astype(np.int64)
    for column in other_columns:
        if _bits(keys) + _bits(column) > 63:
            keys = _dense_rank(keys).astype(np.int64)
        keys <<= _bits(column)
        keys |= column
    return keys


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the 1-based dense rank of each key."""
    order = _argsort(keys)
    sorted_keys = keys[order]
    ranks = np.ones(len(keys), np.int32)
    ranks[order[1:]] = 1 + np.cumsum(
        sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
    )
    return ranks


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort the keys, using a faster, stable sort when key and index fit in one int64."""
    shift = len(keys).bit_length()
    if _bits(keys) + shift > 63:
        return np.argsort(keys)
    packed = keys.astype(np.int64) << shift | np.arange(len(keys))
    packed.sort()
    return packed & (1 << shift) - 1


def _bits(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()

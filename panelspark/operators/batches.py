"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Iterable, Iterator, Sized

import numpy as np


def chunk_batches(batches: Iterable[Sized], min_rows: int) -> Iterator[list]:
    """Group consecutive batches into chunks of at least ``min_rows``; the last may be smaller."""
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield chunk
            chunk, row_count = [], 0
    if row_count:
        yield chunk


def group_indices_by_value(
    values: np.ndarray, max_size: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer with its indices, in chunks of at most ``max_size``."""
    if not len(values):
        return
    # Downcast because NumPy uses a linear-time radix sort for small integer types.
    sort_keys = (values - values.min()).astype(np.min_scalar_type(np.ptp(values)))
    order = np.argsort(sort_keys, kind="stable")
    max_size = max_size or len(values)
    for indices in np.split(order, np.flatnonzero(np.diff(sort_keys[order])) + 1):
        for start in range(0, len(indices), max_size):
            yield int(values[indices[0]]), indices[start : start + max_size]

"""Text batches stored as one UTF-8 byte array, so tasks can vectorize instead of loop per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from panelspark.llm.arrays import (
    read_uint64_windows,
    list_parts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Intermediate arrays take roughly 20x the memory of the input text.
SLICE_BYTES = 1 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps everything else to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> Self:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, target_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, Self]]:
        """Yield ``(rows, batch)`` slices of whole texts, each ending once it has ``target_bytes``."""
        start = 0
        while start < len(self):
            stop = np.searchsorted(self.offsets, self.offsets[start] + target_bytes)
            rows = slice(start, min(int(stop), len(self)))
            yield rows, self[rows]
            start = rows.stop

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch: runs of letters, digits and non-ASCII characters, with A-Z lowercased.

    Word ``i`` spans bytes ``starts[i]:ends[i]`` of the batch, and text ``t`` contains words
    ``offsets[t]:offsets[t + 1]``.
    """

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> Self:
        """Split the texts into words. Words never cross text boundaries."""
        folded = np.frombuffer(
            texts.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        starts, ends = runs(folded != 0, texts.offsets)
        return cls(folded, starts, ends, np.searchsorted(starts, texts.offsets))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )

    def spellings(self) -> pa.Array:
        """Return the case-folded words as an Arrow binary array."""
        return TextBatch(
            self.folded[self.folded != 0], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def beginnings(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` (at most 8) of each word, packed into a uint64."""
        lengths = np.minimum(self.ends - self.starts, num_bytes)
        return read_uint64_windows(self.folded)[self.starts] & _LOW_BYTE_MASKS[lengths]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        values = self.beginnings(8)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        block_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        block_indices = concat_ranges(np.ones_like(block_counts), block_counts)
        positions = np.repeat(self.starts[long_words], block_counts) + 8 * block_indices
        lengths = np.minimum(
            np.repeat(self.ends[long_words], block_counts) - positions, 8
        )
        tail_blocks = (
            read_uint64_windows(self.folded)[positions] & _LOW_BYTE_MASKS[lengths]
        ) ^ mix64(block_indices.view(np.uint64))
        values[long_words] += segment_sums(
            mix64(tail_blocks), lengths_to_offsets(block_counts)
        )
        return mix64(values)


def runs(mask: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the runs of True in ``mask``, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is True inside any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def spans_to_batch_offsets(
    texts: TextBatch, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans (``SPANS_SCHEMA``) to start and end offsets within the batch."""
    values, offsets = list_parts(spans)
    text_starts = np.repeat(texts.offsets[:-1], np.diff(offsets))
    return (
        text_starts + values.field("start").to_numpy(),
        text_starts + values.field("end").to_numpy(),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    The JVM and Python both hold several off-heap copies of a batch, which can reach 64 MB by
    default. Operators never modify the session config, so applications should call this once.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(4 * SLICE_BYTES))


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Run ``func`` as an Arrow UDF on size-bounded ``TextBatch`` slices and any extra columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        slices = TextBatch.of(columns[0]).slices()
        return pa.concat_arrays(
            [
                func(texts, *(column[rows] for column in columns[1:]))
                for rows, texts in slices
            ]
        )

    # Marked non-deterministic only to stop Spark duplicating the call and processing a text twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text, *extra_columns)


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside ``spans`` (``SPANS_SCHEMA``, sorted and disjoint).

    With ``whole_characters``, a UTF-8 character is removed only if a span covers all of its bytes.
    """

    def remove_from_batch(texts: TextBatch, spans: pa.Array) -> pa.Array:
        starts, ends = spans_to_batch_offsets(texts, spans)
        if whole_characters:
            is_continuation_byte = np.append(texts.data >> 6 == 2, False)
            for _ in range(3):
                starts += is_continuation_byte[starts] & (starts < ends)
                ends -= is_continuation_byte[ends] & (starts < ends)
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        cumulative_removed = lengths_to_offsets(ends - starts)[list_parts(spans)[1]]
        return TextBatch(
            texts.data[keep_mask], texts.offsets - cumulative_removed
        ).to_arrow()

    return apply_text_udf(remove_from_batch, "binary", text, spans)

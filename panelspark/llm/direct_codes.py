"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level ``k`` stores the ``k``-th chunk
of every value that has one, plus a bitmap of continuation bits. The rank of a position (the number
of set bits before it) gives the position in the next level, and a rank directory makes this a
constant-time lookup. Small, frequent ids therefore take few bits, while any id can still be read
without decoding its neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from panelspark.llm.arrays import lengths_to_offsets

# The rank directory has one entry per eight 64-bit words of the bitmap.
_WORDS_PER_ENTRY = 8
_BITMAP_COST = 1 + 1 / _WORDS_PER_ENTRY


@dataclass(frozen=True)
class Level:
    """Bit-packed ``chunks`` of ``width`` bits; the last level has an empty bitmap and directory."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    @classmethod
    def pack(cls, chunks: np.ndarray, width: int, has_next: np.ndarray) -> Self:
        """Bit-pack the chunks in groups of eight, each of which fills exactly ``width`` bytes."""
        lanes = np.pad(chunks, (0, 64 + -len(chunks) % 8)).reshape(-1, 8)
        packed = np.zeros((len(lanes), width), np.uint8)
        for lane in range(8):
            byte_offset, shift = divmod(lane * width, 8)
            shifted = lanes[:, lane].astype(np.uint64) << shift
            for byte in range((shift + width + 7) // 8):
                packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
        if not has_next.any():
            return cls(width, packed.ravel(), np.zeros(0, "<u8"), np.zeros(0, "<i8"))
        entry_bits = 64 * _WORDS_PER_ENTRY
        padded = np.pad(has_next, (0, entry_bits - len(has_next) % entry_bits))
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        directory = lengths_to_offsets(np.bitwise_count(bitmap))[
            :-1:_WORDS_PER_ENTRY
        ].astype("<i8")
        return cls(width, packed.ravel(), bitmap, directory)

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the chunks at the given positions."""
        words = np.ndarray(len(self.chunks) - 7, "<u8", self.chunks, strides=(1,))
        bit_offsets = positions * self.width
        shifted = words[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint64)
        return shifted.astype(np.uint32) & (1 << self.width) - 1

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        """Return the chunks in the range ``[start, stop)``."""
        n_groups = (stop + 7) // 8 - start // 8
        lanes = np.empty((n_groups, 8), np.uint32)
        for lane in range(8):
            byte_offset, shift = divmod((start // 8 * 8 + lane) * self.width, 8)
            lanes[:, lane] = (
                np.ndarray(n_groups, "<u8", self.chunks, byte_offset, (self.width,))
                >> shift
            )
        return lanes.ravel()[start % 8 :][: stop - start] & (1 << self.width) - 1

    def goes_on_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the continuation bits at the given positions."""
        return self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1

    def goes_on_between(self, start: int, stop: int) -> np.ndarray:
        """Return the continuation bits in the range ``[start, stop)``."""
        packed = self.bitmap.view(np.uint8)[start // 8 : (stop + 7) // 8]
        return np.unpackbits(packed, bitorder="little").view(bool)[start % 8 :][
            : stop - start
        ]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each position."""
        entry, bit_offset = np.divmod(positions, 64 * _WORDS_PER_ENTRY)
        words = self.bitmap.reshape(-1, _WORDS_PER_ENTRY)[entry]
        prefix_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_WORDS_PER_ENTRY), 0, 64
        ).astype(np.uint64)
        counts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_bits)
        return self.directory[entry] + counts.sum(axis=1, dtype=np.int64)


@dataclass(frozen=True)
class DirectCodes:
    """A compressed sequence of ``size`` unsigned 32-bit integers with random access."""

    size: int
    levels: list[Level]

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode the values using the chunk widths that minimize the encoded size."""
        levels, remaining = [], downcast_unsigned(values)
        for width in _find_optimal_widths(remaining):
            has_next = remaining > (1 << width) - 1
            levels.append(Level.pack(remaining & (1 << width) - 1, width, has_next))
            remaining = remaining[has_next] >> width
        return cls(len(values), levels)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions, using a few lookups per value and level."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.size)).any():
            raise IndexError(f"there are only {self.size} numbers")
        values = np.zeros(len(positions), np.uint32)
        pending_indices = np.arange(len(positions))
        for level, shift in self._shifted_levels():
            values[pending_indices] |= level.chunks_at(positions) << shift
            if len(level.bitmap):
                has_next = level.goes_on_at(positions)
                pending_indices = pending_indices[has_next]
                positions = level.rank(positions[has_next])
        return values

    def between(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the values in the range ``[start, stop)``, using one rank lookup per level."""
        level = self.levels[depth]
        values = level.chunks_between(start, stop)
        if len(level.bitmap):
            pending_indices = np.flatnonzero(level.goes_on_between(start, stop))
            next_start = int(level.rank(np.array([start]))[0])
            values[pending_indices] |= (
                self.between(next_start, next_start + len(pending_indices), depth + 1)
                << level.width
            )
        return values

    def _shifted_levels(self) -> Iterator[tuple[Level, int]]:
        shift = 0
        for level in self.levels:
            yield level, shift
            shift += level.width


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _find_optimal_widths(values: np.ndarray) -> list[int]:
    """Choose chunk widths by dynamic programming over level boundaries, highest bit first."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + _BITMAP_COST * (high < max_bits)) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        )
    return best[0][1]

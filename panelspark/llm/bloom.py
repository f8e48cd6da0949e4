"""A blocked Bloom filter (Bloom, 1970) of 64-bit hashes, built in parallel on the executors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned

from panelspark.llm.arrays import mix64

MAX_FILTER_BYTES = 128 << 20
_BLOCK_BYTES = 1 << 12
# These settings give a false positive rate of about one in three million.
_BYTES_PER_HASH, _MOST_PROBES = 4, 16


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter in which each hash sets ``probes`` bits within one of the ``blocks``."""

    blocks: np.ndarray
    probes: int

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> Self:
        """Build a filter from the ``hash`` column of a materialized DataFrame.

        If the hashes would need more than ``max_bytes``, the false positive rate increases, but
        there are never false negatives.
        """
        num_hashes = max(df.count(), 1)
        num_blocks = math.ceil(
            min(num_hashes * _BYTES_PER_HASH, max_bytes) / _BLOCK_BYTES
        )
        num_probes = min(
            math.ceil(4 * num_blocks * _BLOCK_BYTES / num_hashes), _MOST_PROBES
        )

        def make_empty_filter() -> Self:
            return cls(np.zeros((num_blocks, _BLOCK_BYTES), np.uint8), num_probes)

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_filter = make_empty_filter()
            for batch in batches:
                partition_filter._add(batch["hash"].to_numpy().view(np.uint64))
            nonempty_blocks = np.flatnonzero(partition_filter.blocks.any(axis=1))
            bits = pa.array(
                [partition_filter.blocks[block].tobytes() for block in nonempty_blocks],
                pa.binary(),
            )
            yield pa.record_batch({"block": nonempty_blocks, "bits": bits})

        # Partition by block so that each block is built by one task and the driver collects no
        # more than the size of the filter.
        partitioned_df = df.select("hash").repartition(
            shiftrightunsigned("hash", 32) % num_blocks
        )
        merged_filter = make_empty_filter()
        for block, bits in partitioned_df.mapInArrow(
            build_blocks, "block long, bits binary"
        ).collect():
            merged_filter.blocks[block] = np.frombuffer(bits, np.uint8)
        return merged_filter

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        candidates = np.arange(len(hashes))
        for probe_index in range(self.probes):
            byte_index, bit_mask = self._probe(hashes[candidates], probe_index)
            candidates = candidates[self.blocks[byte_index] & bit_mask != 0]
        return candidates

    def _add(self, hashes: np.ndarray) -> None:
        for probe_index in range(self.probes):
            np.bitwise_or.at(self.blocks, *self._probe(hashes, probe_index))

    def _probe(self, hashes: np.ndarray, probe_index: int) -> tuple[tuple, np.ndarray]:
        """Return the (block, byte) index and the bit mask of the given probe for each hash."""
        slots = mix64(hashes + np.uint64(probe_index)) % (8 * _BLOCK_BYTES)
        return ((hashes >> 32) % len(self.blocks), slots >> 3), (
            1 << (slots & 7)
        ).astype(np.uint8)

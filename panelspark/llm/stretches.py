"""Partition the suffixes of a corpus into groups that can be sorted independently.

A window's anchor is the minimum hash of its 24-byte substrings (winnowing; Schleimer, Wilkerson and
Aiken, 2003). Equal windows have equal anchors, and adjacent windows usually share an anchor.
Aggregating the anchors across the corpus allows two steps, neither of which can miss a match:

- prune windows whose anchor occurs in no other document, since they cannot occur in one either;
- give all windows with the same anchor one partition key (``owner``), the minimum label among the
  chunks that contain the anchor.

The anchors along a duplicated passage have the same owner, so the passage stays in one stretch
(a contiguous byte range of a document).
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from panelspark.llm.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_windows,
    make_list_array,
    list_parts,
    mix64,
    find_run_starts,
)
from panelspark.llm.frames import text_key
from panelspark.llm.texts import TextBatch

ANCHOR_BYTES = 24
STRETCHES_SCHEMA = "doc_id long, key long, start long, owner long, data binary"
# Long documents are split into chunks of this many windows, each with its own label. A chunk is
# much smaller than a bucket, so a bucket filled with its duplicates has few distinct windows.
_PIECE_WINDOWS = 1 << 12
# Bytes of text a task processes at a time, and the number of blocks per anchor aggregation bin.
_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_BIN = 3
_CACHED_BYTES = 1 << 16
_LOW_32_MASK = (1 << 32) - 1


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: anchor code, chunk index, block offset, window count."""

    codes: np.ndarray
    pieces: np.ndarray
    places: np.ndarray
    windows: np.ndarray


def find_shared_stretches(docs: DataFrame, window: int) -> DataFrame:
    """Return the stretches of text whose windows may also occur in another document.

    Each such window lies in exactly one stretch, and equal windows lie in stretches with the same
    ``owner``. The texts are shuffled once, and the anchor aggregation adds eight bytes per anchor.
    """
    text_bytes = col("text").cast("binary").alias("data")
    eligible_docs = docs.filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    )
    total_bytes = eligible_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(total_bytes / _BLOCK_BYTES), 8 * parallelism)
    num_bins = math.ceil(num_blocks / _BLOCKS_PER_BIN)

    chunk_starts = explode(
        sequence(lit(0), length("data") - window, lit(_PIECE_WINDOWS))
    )
    chunks = (
        eligible_docs.select(
            col("doc_id").cast("long"), text_key().alias("key"), text_bytes
        )
        .select("*", chunk_starts.alias("start"))
        .select(
            pmod(xxhash64("doc_id", "key", "start"), lit(num_blocks)).alias("block"),
            shiftrightunsigned(xxhash64("start", "doc_id"), 33).alias("label"),
            "doc_id",
            "key",
            "start",
            substring("data", col("start") + 1, _PIECE_WINDOWS + window - 1).alias(
                "data"
            ),
        )
    )

    def summarize_block(block: pa.Table) -> pa.Table:
        return _summarize_anchors(
            block, _compute_anchors(TextBatch.of(block["data"]), window, num_bins)
        )

    def extract_stretches(block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        texts = TextBatch.of(block["data"])
        return _build_stretches(
            block,
            texts,
            _compute_anchors(texts, window, num_bins),
            shared_anchors,
            window,
        )

    entries_schema = "block long, bin long, entries array<long>"
    anchor_summaries = chunks.groupBy("block").applyInArrow(
        summarize_block, entries_schema
    )
    shared_anchors = anchor_summaries.groupBy("bin").applyInArrow(
        _resolve_shared_anchors, entries_schema
    )
    aliased_chunks = chunks.toDF(*chunks.columns)
    return (
        aliased_chunks.groupBy("block")
        .cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(extract_stretches, STRETCHES_SCHEMA)
    )


def _compute_anchors(block: TextBatch, window: int, num_bins: int) -> _AnchorRuns:
    """Compute anchor runs. Each code has the bin in its high half and 32 hash bits in the low."""
    batch_runs = []
    for rows, texts in block.slices(_CACHED_BYTES):
        words = read_uint64_windows(texts.data) * GOLDEN_RATIO_64
        words ^= words >> 29
        min_hashes = (
            (words[:-23] * GOLDEN_RATIO_64 + words[8:-15]) * GOLDEN_RATIO_64
            + words[16:-7]
        ) * GOLDEN_RATIO_64
        width = 1
        while step := min(width, window - ANCHOR_BYTES + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        is_run_start = np.ones(len(min_hashes), bool)
        is_run_start[1:] = min_hashes[1:] != min_hashes[:-1]
        is_run_start[texts.offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        chunk_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(min_hashes)),
            texts.offsets[chunk_indices + 1] - window + 1,
        )
        hashes = (mix64(min_hashes[starts]) >> 1).view(np.int64)
        codes = (hashes >> 32) % num_bins << 32 | hashes & _LOW_32_MASK
        runs = [
            codes,
            chunk_indices + rows.start,
            starts + block.offsets[rows.start],
            ends - starts,
        ]
        batch_runs.append(np.compress(ends > starts, runs, axis=1))
    return _AnchorRuns(*np.hstack(batch_runs))


def _summarize_anchors(block: pa.Table, anchors: _AnchorRuns) -> pa.Table:
    """Return one entry per distinct anchor in the block, regardless of frequency, grouped by bin.

    Each entry packs 32 hash bits, the 31-bit minimum label and a 1-bit multi-document flag.
    """
    order = np.argsort(anchors.codes)
    group_starts = find_run_starts(anchors.codes[order])
    codes = anchors.codes[order[group_starts]]
    chunk_indices = anchors.pieces[order]
    doc_ids = block["doc_id"].to_numpy()[chunk_indices]
    in_multiple_docs = np.minimum.reduceat(doc_ids, group_starts) < np.maximum.reduceat(
        doc_ids, group_starts
    )
    min_labels = np.minimum.reduceat(
        block["label"].to_numpy()[chunk_indices], group_starts
    )
    entries = codes << 32 | min_labels << 1 | in_multiple_docs
    bin_starts = find_run_starts(codes >> 32)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bin_starts)),
            "bin": codes[bin_starts] >> 32,
            "entries": make_list_array(entries, np.append(bin_starts, len(codes))),
        }
    )


def _resolve_shared_anchors(reports: pa.Table) -> pa.Table:
    """Return each block's entries for shared anchors, updated with the global minimum label."""
    values, offsets = list_parts(reports["entries"])
    order = np.argsort(values.to_numpy())
    entries = values.to_numpy()[order]
    group_starts = find_run_starts(entries >> 32)
    counts = np.diff(group_starts, append=len(entries))
    resolved_entries = np.empty_like(entries)
    resolved_entries[order] = np.repeat(entries[group_starts] | (counts > 1), counts)
    shared_indices = np.flatnonzero(resolved_entries & 1)
    offsets = np.searchsorted(shared_indices, offsets)
    shared_anchors = reports.set_column(
        2, "entries", make_list_array(resolved_entries[shared_indices], offsets)
    )
    return shared_anchors.filter(np.diff(offsets) > 0)


def _build_stretches(
    block: pa.Table,
    texts: TextBatch,
    anchors: _AnchorRuns,
    shared_anchors: pa.Table,
    window: int,
) -> pa.Table:
    """Merge adjacent anchor runs with the same owner into stretches."""
    values, offsets = list_parts(shared_anchors["entries"])
    entries = values.to_numpy()
    codes = (
        np.repeat(shared_anchors["bin"].to_numpy(), np.diff(offsets)) << 32
        | entries >> 32 & _LOW_32_MASK
    )
    entry_indices = (
        pc.index_in(anchors.codes, pa.array(codes)).fill_null(len(codes)).to_numpy()
    )
    owners = np.append((entries & _LOW_32_MASK) >> 1, -1)[entry_indices]
    group_starts = find_run_starts(anchors.pieces, owners)
    lengths = np.add.reduceat(anchors.windows, group_starts) + window - 1
    is_shared = owners[group_starts] >= 0
    group_starts = group_starts[is_shared]
    lengths = lengths[is_shared]
    chunk_indices = anchors.pieces[group_starts]
    starts = anchors.places[group_starts]
    data = texts.data.tobytes()
    stretches = map(
        data.__getitem__, map(slice, starts.tolist(), (starts + lengths).tolist())
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].take(chunk_indices),
            "key": block["key"].take(chunk_indices),
            "start": block["start"].to_numpy()[chunk_indices]
            + starts
            - texts.offsets[chunk_indices],
            "owner": owners[group_starts],
            "data": pa.array(list(stretches), pa.binary()),
        }
    )

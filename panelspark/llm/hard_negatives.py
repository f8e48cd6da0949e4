"""Hard-negative mining for contrastive training: rows close to an anchor but with another label.

Finding the positives, and then the negatives in a score band below each, both use the same top-k
search within given score ranges. The search does not shuffle the vectors. A bounded batch of
anchors is broadcast, each task searches its own length buckets and keeps a local top k per range,
and a ranking per anchor merges the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    lit,
    min_by,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)

from panelspark.llm.arrays import concat_ranges
from panelspark.llm.frames import limit_partitions, share
from panelspark.llm.length_buckets import (
    MAX_SCORE,
    NO_SCORE,
    LengthBucket,
    LabelledVectors,
    iter_length_buckets,
)
from panelspark.operators.columns import union_all
from panelspark.sources.workspace import materialize

# Size limit for one batch of anchors, counting their vector components and top-k entries.
MAX_BATCH_VALUES = 4_000_000
# Bytes of input that a task buckets at a time, and anchors that it scores at a time.
_CHUNK_BYTES, _ANCHORS_PER_BLOCK = 16 << 20, 512
_MATCHES_SCHEMA = "anchor_id long, for_id long, for_score long, vec_id long, score long"


class MiningConfig(NamedTuple):
    """Mining settings, including ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``easiest`` and ``hardest`` times its positive's score. Lower
    scores give no training signal, and higher ones are often mislabelled positives. Components are
    quantized by multiplying by ``scale`` and rounding down, so that scores are exact.
    """

    positives: int = 5
    negatives: int = 10
    easiest: Fraction = Fraction(3, 10)
    hardest: Fraction = Fraction(9, 10)
    scale: int = 256


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = MiningConfig(),
    batch_numbers: int = MAX_BATCH_VALUES,
) -> DataFrame:
    """Mine triplets from rows with an integer ``vec_id``, integer ``label`` and ``embedding``.

    An anchor's positives are the other rows with its label that have the largest inner products.
    Each positive's negatives are the top-scoring rows with other labels within the score band set
    by ``rule``, so a positive that scores below 0 has none. Ties go to the smaller id. The result
    is exact, with columns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the one with the smallest hash. Vectors may be empty, zero or of any
    dimension, and are treated as zero-padded. Pairs whose score overflows a bigint are skipped. The
    result is empty if there are no rows or no anchors, and other columns are ignored. Anchors that
    exceed the ``batch_numbers`` size limit are processed in several passes, with the same result.
    """
    prepared_df = materialize(
        _prepare_vectors(vectors, is_anchor, rule.scale), "labelled_vectors"
    )
    anchors = prepared_df.filter("is_anchor")
    values_per_anchor = size("embedding") + 2 * rule.positives * rule.negatives
    num_batches = math.ceil(
        (anchors.agg(F.sum(values_per_anchor)).first()[0] or 1) / batch_numbers
    )
    batch_id = pmod(xxhash64("vec_id"), lit(num_batches))
    return union_all(
        _mine_batch(
            limit_partitions(prepared_df),
            anchors.filter(batch_id == batch).toArrow(),
            rule,
        )
        for batch in range(num_batches)
    )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    long_cols = (col(name).cast("long") for name in ("vec_id", "label"))
    df = vectors.select(*long_cols, "embedding", is_anchor.alias("is_anchor"))
    is_finite = forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    row = min_by(struct(*df.columns), xxhash64(*df.columns)).alias("row")
    valid_df = df.dropna(subset=["vec_id", "label"]).filter(is_finite)
    return valid_df.groupBy("vec_id").agg(row).select("row.*")


@dataclass(frozen=True, eq=False)
class _SearchRequests:
    """Score ranges to search and their positives' ids and scores, indexed by anchor and request."""

    anchors: LabelledVectors
    lowest: np.ndarray
    highest: np.ndarray
    for_ids: np.ndarray
    for_scores: np.ndarray


def _mine_batch(df: DataFrame, anchors: pa.Table, rule: MiningConfig) -> DataFrame:
    blocks = [
        group[start : start + _ANCHORS_PER_BLOCK]
        for group in LabelledVectors.by_dimension(anchors, rule.scale)
        for start in range(0, len(group), _ANCHORS_PER_BLOCK)
    ]

    def build_requests(
        ranges_by_anchor: dict[int, list[tuple]], width: int
    ) -> list[_SearchRequests]:
        def pad_ranges(anchor_id: int) -> list[tuple]:
            empty_range = (MAX_SCORE, NO_SCORE, 0, 0)
            return [*ranges_by_anchor.get(anchor_id, []), *[empty_range] * width][
                :width
            ]

        tables = (
            np.array([pad_ranges(anchor_id) for anchor_id in block.ids], np.int64)
            for block in blocks
        )
        return [
            _SearchRequests(block, *table.transpose(2, 0, 1))
            for block, table in zip(blocks, tables)
        ]

    full_ranges = dict.fromkeys(
        anchors["vec_id"].to_pylist(), [(NO_SCORE, MAX_SCORE, 0, 0)]
    )
    positives = _search_top_k(
        df, build_requests(full_ranges, 1), rule.positives, True, rule.scale
    )
    bands = {}
    for anchor_id, positive_id, score in positives.select(
        "anchor_id", "vec_id", "score"
    ).collect():
        min_score = math.ceil(rule.easiest * score)
        max_score = math.floor(rule.hardest * score)
        if min_score <= max_score:
            bands.setdefault(anchor_id, []).append(
                (min_score, max_score, positive_id, score)
            )

    negatives = _search_top_k(
        df, build_requests(bands, rule.positives), rule.negatives, False, rule.scale
    )
    return negatives.selectExpr(
        "anchor_id",
        "for_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "for_score AS positive_score",
        "score AS negative_score",
    )


def _search_top_k(
    df: DataFrame,
    requests: Sequence[_SearchRequests],
    count: int,
    same_label: bool,
    scale: int,
) -> DataFrame:
    """Materialize the top ``count`` matches for each request, with their ``rank``."""
    broadcast_requests = share(df.sparkSession, requests)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trackers = [
            _TopKTracker(block, count, same_label) for block in broadcast_requests.value
        ]
        for chunk in _iter_chunks(batches):
            for vectors in LabelledVectors.by_dimension(chunk, scale):
                for bucket in iter_length_buckets(vectors):
                    for tracker in trackers:
                        tracker.consider(bucket)
        for tracker in trackers:
            yield tracker.matches()

    window = Window.partitionBy("anchor_id", "for_id").orderBy(desc("score"), "vec_id")
    matches = df.drop("is_anchor").mapInArrow(search_partition, _MATCHES_SCHEMA)
    ranked = matches.withColumn("rank", row_number().over(window))
    try:
        return materialize(ranked.filter(col("rank") <= count), "matches")
    finally:
        broadcast_requests.destroy()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class _TopKTracker:
    """Running top-k matches for each request; the k-th score is the pruning threshold."""

    def __init__(self, requests: _SearchRequests, count: int, same_label: bool):
        self.requests = requests
        self.same_label = same_label
        self.scores = np.full((*requests.lowest.shape, count), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def consider(self, bucket: LengthBucket) -> None:
        requests = self.requests
        anchors = self.requests.anchors
        rows = bucket.rows
        thresholds = np.maximum(requests.lowest, self.scores[..., -1]).min(axis=1)
        candidates = bucket.candidates(anchors, thresholds)
        candidates &= (anchors.labels[:, None] == rows.labels) == self.same_label
        anchor_idx, row_idx, pair_scores = bucket.verify(
            anchors, candidates, thresholds
        )

        ids = rows.ids[row_idx, None]
        scores = pair_scores[:, None]
        kth_ids = self.ids[anchor_idx, :, -1]
        kth_scores = self.scores[anchor_idx, :, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        in_range = (requests.lowest[anchor_idx] <= scores) & (
            scores <= requests.highest[anchor_idx]
        )
        pair_idx, request_idx = np.nonzero(
            is_better & in_range & (ids != anchors.ids[anchor_idx, None])
        )
        self._merge(
            anchor_idx[pair_idx] * self.scores.shape[1] + request_idx,
            pair_scores[pair_idx],
            ids[pair_idx, 0],
        )

    def matches(self) -> pa.RecordBatch:
        anchor_idx, request_idx, _ = match_idx = np.nonzero(self.scores != NO_SCORE)
        columns = {
            "anchor_id": self.requests.anchors.ids[anchor_idx],
            "for_id": self.requests.for_ids[anchor_idx, request_idx],
            "for_score": self.requests.for_scores[anchor_idx, request_idx],
        }
        return pa.record_batch(
            columns | {"vec_id": self.ids[match_idx], "score": self.scores[match_idx]}
        )

    def _merge(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[2]
        updated_slots = np.unique(slots)
        best_scores = self.scores.reshape(-1, k)
        best_ids = self.ids.reshape(-1, k)
        slots = np.concatenate([slots, updated_slots.repeat(k)])
        scores = np.append(scores, best_scores[updated_slots])
        ids = np.append(ids, best_ids[updated_slots])
        order = np.lexsort((ids, ~scores, slots))
        starts = np.searchsorted(slots[order], updated_slots)
        top_k_idx = order[
            concat_ranges(starts, np.full(len(updated_slots), k))
        ].reshape(-1, k)
        best_scores[updated_slots], best_ids[updated_slots] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )

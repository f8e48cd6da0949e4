"""Approximate nearest neighbour search by inner product, using an index of learned partitions.

Each vector is assigned to the partition the router scores highest and stored in blocks of bounded
size. A query probes several of its top-ranked partitions and is scored exactly within them. The
probe count is calibrated so that a sample of queries reaches a target recall against exact search.

Index blocks are not shuffled at query time. Queries are broadcast in bounded batches and each task
emits only its top k per query, so shuffle size grows only with the number of queries.

Input tables need ``vec_id`` and ``embedding`` columns. A row is skipped if its id is null, or if its
vector is null, empty, all zeros, or has a null or non-finite component. Missing dimensions count as
zeros, and a very long vector does not force the others to be padded to its length. Rows are
deduplicated by id, keeping one vector deterministically. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from panelspark.llm.arrays import list_parts, concat_ranges, find_run_starts
from panelspark.llm.frames import sample_by_key, limit_partitions, share
from panelspark.llm.routing import Router, fit_router, partition_graph
from panelspark.operators.columns import union_all
from panelspark.sources.workspace import materialize

SAMPLE_SIZE = 10_000
CALIBRATION_QUERIES = 400
BLOCK_VECTORS = 2048
QUERY_BATCH_BYTES = 32 << 20
_GRAPH_NEIGHBOURS = 10
_SAMPLE_PER_PART = 20
_QUERY_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class Index:
    """A vector index, materialized as ``blocks`` grouped by partition and shard.

    ``sizes`` and ``shards`` hold the vector count and shard count of each partition. A query
    searches ``probes`` partitions, which achieved ``recall`` on the calibration queries. Queries
    run in batches of about ``batch_bytes``, including their probe masks and results.
    """

    router: Router
    blocks: DataFrame
    sizes: np.ndarray
    shards: np.ndarray
    probes: int = 1
    recall: float = 1.0
    batch_bytes: int = QUERY_BATCH_BYTES

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact inner product in double precision, with ties broken by smaller id.
        The row with the query's own id is excluded. Extra partitions are probed until they contain
        ``k`` other vectors, so fewer results are returned only if the index is too small.
        """
        return _search_index(self, _select_valid_vectors(queries), k)


def build_index(
    df: DataFrame,
    k: int,
    target_recall: float = 0.96,
    sample_size: int = SAMPLE_SIZE,
    parts: int | None = None,
    block_vectors: int = BLOCK_VECTORS,
    seed: int = 0,
) -> Index:
    """Build an index over the vectors in ``df``, calibrated for top-``k`` search.

    Partitions are learned from at most ``sample_size`` vectors. The partition count defaults to
    half the square root of the row count, and is capped to leave twenty sampled vectors per
    partition. Large partitions are split into shards of about ``block_vectors`` vectors. An index
    built from empty input returns no results.
    """
    vectors_df = materialize(_select_valid_vectors(df), "vectors")
    # The router only uses dimensions that are present in at least 10% of the vectors.
    count, dim = vectors_df.agg(
        F.count("*"), percentile_approx(F.size("vector"), 0.9)
    ).first()
    max_parts = min(count, sample_size) // _SAMPLE_PER_PART
    parts = min(parts or round(math.sqrt(count) / 2), max_parts)
    if parts < 2:
        return _materialize_index(
            vectors_df, _make_single_partition_router(dim), block_vectors
        )

    sample_df = materialize(
        sample_by_key(vectors_df, "id", sample_size, seed), "sample"
    )
    knn_df = _search_index(
        _materialize_index(
            sample_df, _make_single_partition_router(dim), block_vectors
        ),
        sample_df,
        _GRAPH_NEIGHBOURS,
    )
    nodes = sample_df.toArrow().sort_by("id")
    edge_table = knn_df.select("query_id", "vec_id").toArrow()
    points = _to_padded_matrix(nodes["vector"], dim)
    edges = np.searchsorted(
        nodes["id"].to_numpy(), [column.to_numpy() for column in edge_table.columns]
    )
    router = fit_router(
        points, edges, partition_graph(points, edges, parts, seed), parts
    )
    calibration_df = materialize(
        sample_by_key(vectors_df, "id", CALIBRATION_QUERIES, seed + 1), "trial"
    )
    return _calibrate_index(
        _materialize_index(vectors_df, router, block_vectors),
        calibration_df,
        k,
        target_recall,
    )


def exact_search(df: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a blockwise brute-force search, giving the result that ``Index.search`` approximates."""
    return build_index(df, k, parts=1).search(queries, k)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the valid rows as ``id`` and ``vector``, deduplicated by id."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite & exists("embedding", lambda value: value != 0) & isnotnull("vec_id")
    )
    valid_df = df.filter(is_valid).select(
        col("vec_id").cast("long").alias("id"), "embedding"
    )
    return valid_df.groupBy("id").agg(F.min("embedding").alias("vector"))


def _dimension_bucket() -> Column:
    """Bucket vectors by log2 of their dimension, so padding within a bucket stays under 2x."""
    return floor(log2(F.size("vector"))).alias("width_class")


def _make_single_partition_router(dim: int | None) -> Router:
    return Router(np.zeros(dim or 1), np.zeros((dim or 1, 1)), np.zeros(1))


def _materialize_index(
    vectors_df: DataFrame, router: Router, block_vectors: int
) -> Index:
    @arrow_udf("long")
    def assign_partition(column: pa.Array) -> pa.Array:
        return pa.array(
            router.scores(_to_padded_matrix(column, len(router.centre))).argmax(axis=1)
        )

    if len(router.biases) > 1:
        assigned_df = materialize(
            vectors_df.withColumn("part", assign_partition("vector")), "placed"
        )
    else:
        assigned_df = vectors_df.withColumn("part", lit(0).cast("long"))
    sizes = np.zeros(len(router.biases), np.int64)
    for part, size in assigned_df.groupBy("part").count().collect():
        sizes[part] = size
    shard_counts = -(-sizes // block_vectors)
    shard = pmod(xxhash64("id"), lit(shard_counts)[col("part").cast("int")]).alias(
        "shard"
    )
    members = collect_list(struct("id", "vector")).alias("members")
    blocks_df = materialize(
        assigned_df.groupBy("part", shard, _dimension_bucket()).agg(members), "index"
    )
    return Index(router, blocks_df, sizes, shard_counts)


def _calibrate_index(
    index: Index, calibration_df: DataFrame, k: int, target_recall: float
) -> Index:
    """Choose the probe count from the router's rank of each true neighbour's partition."""
    exhaustive_index = replace(index, probes=len(index.sizes))
    ground_truth = (
        _find_nearest_neighbours(exhaustive_index, calibration_df, k)
        .select("query_id", "part")
        .toArrow()
    )
    queries = calibration_df.toArrow().sort_by("id")
    ranked_parts = index.router.preferences(
        _to_padded_matrix(queries["vector"], len(index.router.centre))
    )
    query_idx = np.searchsorted(
        queries["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = (
        np.argsort(ranked_parts, axis=1)[query_idx, ground_truth["part"].to_numpy()] + 1
    )
    probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return replace(
        index, probes=probes, recall=float(np.mean(required_probes <= probes))
    )


def _search_index(index: Index, queries: DataFrame, k: int) -> DataFrame:
    return _find_nearest_neighbours(index, queries, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _find_nearest_neighbours(index: Index, queries: DataFrame, k: int) -> DataFrame:
    router = index.router
    sizes = index.sizes
    probes = index.probes

    def compute_probe_masks(vectors: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(vectors), _QUERY_CHUNK_SIZE):
            chunk = _to_padded_matrix(
                vectors.slice(start, _QUERY_CHUNK_SIZE), len(router.centre)
            )
            ranked_parts = router.preferences(chunk)
            preceding_count = (
                np.cumsum(sizes[ranked_parts], axis=1) - sizes[ranked_parts]
            )
            mask_by_rank = (np.arange(len(sizes)) < probes) | (preceding_count <= k)
            mask_by_part = np.take_along_axis(
                mask_by_rank, np.argsort(ranked_parts, axis=1), axis=1
            )
            yield from map(bytes, mask_by_part)

    probe_mask_udf = arrow_udf(
        lambda vectors: pa.array(compute_probe_masks(vectors), pa.binary()), "binary"
    )
    probe_mask = (
        probe_mask_udf("vector") if probes < len(sizes) else lit(b"\x01" * len(sizes))
    )
    routed_df = queries.select("*", _dimension_bucket(), probe_mask.alias("probed"))
    total_bytes = queries.agg(
        F.sum(8 * F.size("vector") + len(sizes) + 32 * k)
    ).first()[0]
    num_batches = math.ceil((total_bytes or 1) / index.batch_bytes)
    routed_df = materialize(routed_df, "queries") if num_batches > 1 else routed_df
    batch_id = pmod(xxhash64("id"), lit(num_batches))
    return union_all(
        _search_batch(index, routed_df.filter(batch_id == batch).toArrow(), k)
        for batch in range(num_batches)
    )


def _search_batch(index: Index, routed_queries: pa.Table, k: int) -> DataFrame:
    """Materialize the top ``k`` for each query, searching the partitions in its ``probed`` mask."""
    num_parts = len(index.sizes)
    broadcast_queries = share(
        index.blocks.sparkSession, routed_queries.combine_chunks()
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_table = broadcast_queries.value
        candidates = []
        buffered_rows = 0
        queries = query_table.select(["id", "vector"])
        dim_buckets = query_table["width_class"].to_numpy()
        probe_mask = np.frombuffer(
            b"".join(query_table["probed"].to_pylist()), bool
        ).reshape(-1, num_parts)
        for batch in batches:
            for part, members in zip(*batch.columns):
                for query_idx in _group_queries_by_dimension(
                    np.flatnonzero(probe_mask[:, part.as_py()]), dim_buckets
                ):
                    top_k = _top_k_in_block(queries.take(query_idx), members.values, k)
                    candidates.append(
                        top_k.append_column("part", pa.repeat(part, len(top_k)))
                    )
                    buffered_rows += len(top_k)
                    if buffered_rows > 2 * k * len(query_table):
                        candidates = [
                            _top_k_per_query(pa.concat_batches(candidates), k)
                        ]
                        buffered_rows = 0
        if candidates:
            yield _top_k_per_query(pa.concat_batches(candidates), k)

    blocks_df = limit_partitions(index.blocks.select("part", "members"))
    candidates_df = blocks_df.mapInArrow(
        search_blocks, "query_id long, vec_id long, score double, part long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
    try:
        return materialize(ranked_df.filter(col("rank") <= k), "neighbours")
    finally:
        broadcast_queries.destroy()


def _group_queries_by_dimension(
    query_idx: np.ndarray, dim_buckets: np.ndarray
) -> Iterator[np.ndarray]:
    for bucket in np.unique(dim_buckets[query_idx]):
        bucket_queries = query_idx[dim_buckets[query_idx] == bucket]
        yield from np.array_split(
            bucket_queries, math.ceil(len(bucket_queries) / _QUERY_CHUNK_SIZE)
        )


def _top_k_per_query(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids, vec_ids, scores = (
        candidates[name].to_numpy() for name in ("query_id", "vec_id", "score")
    )
    order = np.lexsort([vec_ids, -scores, query_ids])
    starts = find_run_starts(query_ids[order])
    return candidates.take(
        order[concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))]
    )


def _top_k_in_block(queries: pa.Table, members: pa.Array, k: int) -> pa.RecordBatch:
    """Return the top ``k`` vectors in a block for each query.

    A matrix product selects candidates, with a tolerance for rounding error. The candidates are
    then rescored by summing in dimension order, so that identical vectors get identical scores
    regardless of which block stores them.
    """
    query_ids = queries["id"].to_numpy()
    vec_ids = members.field("id").to_numpy()
    vector_columns = queries["vector"], members.field("vector")
    dim = min(
        pc.max(pc.list_value_length(vectors)).as_py() for vectors in vector_columns
    )
    query_matrix, block_matrix = (
        _to_padded_matrix(vectors, dim) for vectors in vector_columns
    )
    non_self_mask = query_ids[:, None] != vec_ids
    approx_scores = np.where(non_self_mask, query_matrix @ block_matrix.T, -np.inf)
    kth = max(len(vec_ids) - k, 0)
    tolerance = (
        4
        * dim
        * np.finfo(float).eps
        * (np.abs(query_matrix) @ np.abs(block_matrix).max(axis=0))
    )
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    rows, columns = np.nonzero(non_self_mask & (approx_scores >= cutoff[:, None]))

    scores = np.zeros(len(rows))
    for query_values, block_values in zip(query_matrix.T.copy(), block_matrix.T.copy()):
        scores += query_values[rows] * block_values[columns]
    candidates = {
        "query_id": query_ids[rows],
        "vec_id": vec_ids[columns],
        "score": scores,
    }
    return _top_k_per_query(pa.record_batch(candidates), k)


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each to ``dim`` columns."""
    values, offsets = list_parts(vectors)
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(lengths), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values.to_numpy()[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from panelspark.llm.neighbours import build_index, exact_search
from panelspark.llm.queries import nearest_vectors
from panelspark.llm.routing import partition_graph
from tests.helpers import assert_rows_equal, make_df, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    results = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [n for n in np.lexsort([ids, -scores]) if ids[n] != query_id][:k]
        results += [
            (query_id, rank, int(ids[n]), float(scores[n]))
            for rank, n in enumerate(top_k, 1)
        ]
    return results


def recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {row[::2] for row in results} & {row[::2] for row in ground_truth}
    ) / len(ground_truth)


def test_nearest_vectors_query_reaches_90_percent_recall_with_exact_scores(
    spark, sample_dir
):
    vectors_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    vectors = dict(collect_rows(vectors_df.select("vec_id", "embedding")))
    results = collect_rows(nearest_vectors(spark, sample_dir))
    ground_truth = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert sorted(row[:2] for row in results) == sorted(row[:2] for row in ground_truth)
    assert recall(results, ground_truth) >= 0.9
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_clustered_vectors_need_few_probes_and_skewed_partition_is_sharded(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    points += 0.2 * rng.normal(size=points.shape)
    points[2000:] = points[2000]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    index = build_index(vectors_df, 10, sample_size=1500, block_vectors=200)
    assert index.sizes.sum() == 3000
    assert index.probes <= len(index.sizes) / 4
    assert index.blocks.agg(F.max(size("members"))).first()[0] < 300
    results = collect_rows(index.search(vectors_df.filter("vec_id % 50 = 0"), 10))
    assert (
        recall(results, brute_force_knn(vectors, list(range(0, 3000, 50)), 10)) >= 0.9
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    neighbours = np.argsort(-points @ points.T, axis=1)[:, 1:9]
    edges = np.array([np.repeat(np.arange(600), 8), neighbours.ravel()])
    labels = partition_graph(points, edges, 6, seed=0)
    assert np.bincount(labels).max() <= 111
    assert np.mean(labels[edges[0]] == labels[edges[1]]) > 0.85


def test_handles_edge_case_rows_and_ties(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [0.5, 0.0],
        3: [0.5, 0.0],
        4: [-1.0, -1.0],
        5: [0.1, 0.2],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (2, [0.5]),
        (1, [1.0, 2.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"id": lit(0), "vector": lit("x")}
    )
    assert_rows_equal(
        build_index(df, 20).search(df, 20),
        brute_force_knn(valid_vectors, list(valid_vectors), 20),
    )
    assert_rows_equal(
        exact_search(df, df, 2), brute_force_knn(valid_vectors, list(valid_vectors), 2)
    )


def test_oversized_vectors_do_not_pad_others_and_batch_size_does_not_affect_results(
    spark,
):
    points = np.random.default_rng(0).normal(size=(2000, 4)).tolist()
    oversized_vectors = [[1.0] * 300_000, [0.5] * 400_000]
    vectors_df = make_df(
        spark, list(enumerate(points + oversized_vectors)), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, 3)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert len(index.router.centre) == 4
    results = collect_rows(index.search(queries_df, 3))
    assert (2000, 1, 2001, 150_000.0) in results and len(results) == 3 * 21
    assert_rows_equal(
        replace(index, batch_bytes=1 << 20).search(queries_df, 3), results
    )


def test_handles_empty_and_single_row_inputs(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_row_df = make_df(spark, [(1, [1.0, 2.0])], VECTORS_SCHEMA)
    assert build_index(empty_df, 3).search(single_row_df, 3).count() == 0
    index = build_index(single_row_df, 3)
    assert (
        index.search(empty_df, 3).count() == index.search(single_row_df, 3).count() == 0
    )

"""Test hard negative mining against a brute-force reference that scores every pair."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from panelspark.llm.hard_negatives import MiningConfig, mine_hard_negatives
from panelspark.llm.length_buckets import (
    LengthBucket,
    LabelledVectors,
    iter_length_buckets,
)
from tests.helpers import assert_rows_equal, make_df

SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_triplets(rows, stride, config=MiningConfig()):
    valid_vectors = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector, *(vector or []))
        and all(map(math.isfinite, vector))
    }
    for anchor in (vec_id for vec_id in valid_vectors if vec_id % stride == 0):
        anchor_label, anchor_vector = valid_vectors[anchor]
        scored = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (label, vector) in valid_vectors.items()
            if vec_id != anchor
        )
        scored = [(-score, *rest) for score, *rest in scored if abs(score) < 2**63]
        for positive_score, positive, _ in [row for row in scored if row[2]][
            : config.positives
        ]:
            min_score, max_score = (
                config.easiest * positive_score,
                config.hardest * positive_score,
            )
            candidates = [
                row for row in scored if not row[2] and min_score <= row[0] <= max_score
            ]
            for rank, (negative_score, negative, _) in enumerate(
                candidates[: config.negatives], 1
            ):
                yield anchor, positive, rank, negative, positive_score, negative_score


def generate_random_rows(count, dimension, norm_sigma):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(count, dimension))
    vectors *= rng.lognormal(0, norm_sigma, (count, 1))
    return list(zip(range(count), rng.integers(0, 4, count).tolist(), vectors.tolist()))


def run_mining(spark, rows, stride, **options):
    vectors_df = make_df(spark, rows, SCHEMA).repartition(3)
    return mine_hard_negatives(vectors_df, col("vec_id") % stride == 0, **options)


@pytest.mark.parametrize(("dimension", "spread_of_lengths"), [(3, 1.0), (32, 0.0)])
def test_triplets_match_brute_force(spark, dimension, spread_of_lengths):
    rows = generate_random_rows(3000, dimension, spread_of_lengths)
    expected = list(brute_force_triplets(rows, 100))
    assert len(expected) > 1400
    assert_rows_equal(run_mining(spark, rows, 100), expected)


def test_handles_ties_duplicate_vectors_and_multiple_batches(spark):
    config = MiningConfig(3, 4, Fraction(0), Fraction(1), scale=1)
    rows = [
        (n, label, v if n % 3 else [2.0, 1.0])
        for n, label, v in generate_random_rows(1500, 2, 0.0)
    ]
    assert_rows_equal(
        run_mining(spark, rows, 25, rule=config, batch_numbers=800),
        brute_force_triplets(rows, 25, config),
    )


def test_handles_edge_case_rows(spark):
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan] * 4,
        [-math.inf],
        [2.0],
        [0.1] * 5000,
    ]
    edge_cases += [[1e13 + 0.7, -3e12, 0.3, 1.0], [1e200] * 4, [-1e-9] * 4]
    rows = generate_random_rows(150, 4, 0.3)
    rows += [
        (1000 + 5 * n, n % 3, vector)
        for n, vector in enumerate(edge_cases + edge_cases)
    ]
    rows += [
        (None, 1, [1.0]),
        (2000, None, [1.0]),
        (-10, 9, [1.0]),
        (-20, 9, [-1.0]),
        *rows[:20],
    ]
    vectors_df = make_df(spark, rows, SCHEMA)
    colliding_df = vectors_df.withColumns(
        dict.fromkeys(["score", "rank", "is_anchor", "row"], lit(1))
    )
    assert_rows_equal(
        mine_hard_negatives(colliding_df, col("vec_id") % 10 == 0),
        brute_force_triplets(rows, 10),
    )
    assert mine_hard_negatives(vectors_df, lit(False)).isEmpty()
    assert mine_hard_negatives(vectors_df.limit(0), lit(True)).isEmpty()


@pytest.mark.parametrize("quantile", [0.01, 0.5, 0.999])
def test_pruning_has_no_false_negatives_and_skips_most_rows_at_high_threshold(quantile):
    directions = np.random.default_rng(1).normal(size=(6000, 5))
    values = np.floor(
        256 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    )
    vectors = LabelledVectors(np.arange(len(values)), np.zeros(len(values)), values)
    queries, num_candidates = vectors[:60], 0
    thresholds = np.quantile(queries.values @ values.T, quantile, axis=1).astype(
        np.int64
    )
    for bucket in iter_length_buckets(vectors):
        candidates = bucket.candidates(queries, thresholds)
        assert candidates[
            queries.values @ bucket.rows.values.T >= thresholds[:, None]
        ].all()
        num_candidates += candidates.sum()
    assert quantile < 0.9 or num_candidates < 0.02 * len(queries) * len(vectors)


@pytest.mark.parametrize("density", [0.0, 0.03, 0.8])
def test_verify_matches_brute_force_for_sparse_and_dense_candidates(density):
    rng = np.random.default_rng(2)
    values = rng.integers(-256, 256, (1500, 70))
    vectors = LabelledVectors(
        np.arange(len(values)), np.zeros(len(values)), values.astype(float)
    )
    candidates = rng.random((90, len(vectors))) < density
    thresholds = np.arange(-45, 45) * 1000
    query_idx, row_idx, scores = LengthBucket(vectors).verify(
        vectors[:90], candidates, thresholds
    )
    dot_products = values[:90] @ values.T
    assert np.array_equal(
        (query_idx, row_idx),
        np.nonzero(candidates & (dot_products >= thresholds[:, None])),
    )
    assert np.array_equal(scores, dot_products[query_idx, row_idx])

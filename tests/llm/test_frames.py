import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from panelspark.llm.arrays import HashSet
from panelspark.llm.components import find_connected_components
from panelspark.llm.frames import (
    sample_by_key,
    filter_by_keys,
    join_skewed_groups,
    share,
    add_prefix_sum,
)
from tests.helpers import assert_rows_equal, make_df, collect_rows


@pytest.mark.parametrize("largest", [1, 10])
def test_skew_join_result_is_same_with_partial_or_full_broadcast(spark, largest):
    df = make_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)], "key string, n int"
    )
    groups_df = make_df(spark, [("a", 2), ("b", 1), (None, 1)], "key string, rows long")
    expected = [("a", 1, 2), ("a", 2, 2), ("b", 3, 1), (None, 4, 1)]
    assert_rows_equal(
        join_skewed_groups(df, groups_df, ["key"], "inner", largest), expected
    )
    assert_rows_equal(
        join_skewed_groups(df, groups_df, ["key"], "left", largest),
        [*expected, ("c", 5, None)],
    )


def test_skew_join_keeps_hot_key_spread_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(0, 900, 1, 6).select((col("id") * (col("id") % 3)).alias("key"))
    groups_df = df.groupBy("key").agg(count("*").alias("rows"))
    joined_df = join_skewed_groups(df, groups_df, ["key"], largest=2)
    joined_df = joined_df.withColumn("task", spark_partition_id())
    assert (
        len(
            {
                partition_id
                for key, _, partition_id in collect_rows(joined_df)
                if key == 0
            }
        )
        == 6
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_filter_by_keys_handles_column_name_collisions(spark, broadcast_keys):
    df = make_df(spark, [(1, "a"), (2, "b"), (None, "c")], "doc_id long, id string")
    keys_df = make_df(spark, [(2,), (2,), (None,)], "id long")
    join_keys = {"id": col("doc_id")}
    assert_rows_equal(
        filter_by_keys(df, keys_df, join_keys, "left_anti", broadcast_keys), [(1, "a")]
    )


def test_sample_by_key_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(300).select((col("id") % 100).alias("key"), "id")
    sample = collect_rows(sample_by_key(df, "key", 10, seed=1))
    assert len({key for key, _ in sample}) == len(sample) == 10
    assert_rows_equal(sample_by_key(df.repartition(7), "key", 10, seed=1), sample)


def test_broadcast_value_unpickles_without_package_installed(spark, tmp_path):
    broadcast = share(spark, HashSet(np.arange(3, dtype=np.uint64)))
    script = f"import pickle; assert len(pickle.load(open({broadcast._path!r}, 'rb')).hashes) == 3"
    subprocess.run([sys.executable, "-I", "-c", script], cwd=tmp_path, check=True)


def test_prefix_sum_accumulates_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    prefix_sums_df = add_prefix_sum(spark.range(200), [desc("id")], col("id"), "before")
    assert_rows_equal(prefix_sums_df, [(n, sum(range(n + 1, 200))) for n in range(200)])


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(200, leaf) for leaf in range(100, 120)] * 2
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 120), 200]
    ]
    assert_rows_equal(
        find_connected_components(make_df(spark, edges, "id long, root long")), expected
    )

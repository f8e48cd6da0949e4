import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from panelspark.llm.mixing import MixConfig, mix_sources, plan_mix
from panelspark.llm.queries import source_mix
from tests.helpers import assert_rows_equal, make_df, collect_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_targets_follow_weights_and_redistribute_excess(spark):
    sizes = {"Z": 700, "a": 10, "b": 140, "é": 100, None: 50}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    plan_df = plan_mix(make_df(spark, rows, DOCS_SCHEMA), MixConfig(weights=(1, 2, 3)))
    # "a" and null hit their caps in the first round; redistributing their excess then caps "b" too.
    expected = [("Z", 200.0), ("a", 30.0), ("b", 420.0), ("é", 200.0), (None, 150.0)]
    assert_rows_equal(plan_df.select("source", "target"), expected)


@pytest.mark.parametrize("draws", [1, 16])
def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark, draws):
    source = when(col("id") % 4 == 0, "small").otherwise("large").alias("source")
    docs_df = spark.range(8000).select(
        col("id").alias("doc_id"), lit("a b").alias("text"), source
    )
    config = MixConfig({"small": 2, "large": 3}, draws=draws)
    plan = plan_mix(docs_df, config).collect()
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in plan
    )
    for name, target in (("small", 6400), ("large", 9600)):
        sampled_words = sum(2 * row.copies for row in plan if row.source == name)
        assert sampled_words == pytest.approx(target, rel=0.03 if draws == 1 else 0.003)
    copy_counts = Counter(
        row[0] for row in collect_rows(mix_sources(docs_df.repartition(5), config))
    )
    assert copy_counts == {row.doc_id: row.copies for row in plan if row.copies}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a\tb\x0bc\xa0d ", None),
        (1, "a\tb\x0bc\xa0d ", None),
        (None, "w " * 99_994, None),
    ]
    rows += [(2, None, None), (3, "", "wordless"), (4, "w " * 100_000, "unlisted")]
    colliding_columns = {
        name: lit(0) for name in ("row", "rows", "size", "copies", "rate")
    }
    docs_df = make_df(spark, rows, DOCS_SCHEMA).withColumns(colliding_columns)
    config = MixConfig({None: 1, "wordless": 1})
    assert_rows_equal(
        mix_sources(docs_df, config), [(*row, 0, 0, 0, 0, 0) for row in rows[:4]] * 2
    )
    expected = [(3, 2), (3, 2), (99_994, 2), (0, 2), (0, 0), (100_000, 0)]
    assert_rows_equal(plan_mix(docs_df, config).select("size", "copies"), expected)
    assert mix_sources(make_df(spark, [], DOCS_SCHEMA), MixConfig()).count() == 0


def test_sizes_and_targets_match_reference_implementation(spark, sample_dir, tmp_path):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = collect_rows(sample_df.select("doc_id", "text", "source"))
    rows += [
        (-1, None, "Ä"),
        (-2, "a\xa0b\x0bc", None),
        (-3, "", "wordless"),
        (-4, "w " * 99, "Z"),
    ]
    make_df(spark, rows, DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    sizes = [len(re.findall("[^\x20\x09-\x0d]+", row[1] or "")) for row in rows]
    totals = Counter()
    for size, (_, _, source) in zip(sizes, rows):
        totals[source] += size
    pending_weights = {
        s: 1 + n % 3 for n, s in enumerate([*sorted(totals.keys() - {None}), None])
    }
    targets = {}
    while pending_weights:
        words_per_weight = (totals.total() - sum(targets.values())) / sum(
            pending_weights.values()
        )
        shares = {
            source: words_per_weight * weight
            for source, weight in pending_weights.items()
        }
        caps = {source: 3.0 * totals[source] for source in shares}
        targets |= {s: caps[s] for s in shares if shares[s] > caps[s]} or shares
        pending_weights = {
            s: weight for s, weight in pending_weights.items() if s not in targets
        }

    result_df = source_mix(spark, str(tmp_path)).select(
        "doc_id", "size", "source_size", "target"
    )
    assert_rows_equal(
        result_df,
        [(n, size, totals[s], targets[s]) for size, (n, _, s) in zip(sizes, rows)],
    )


def test_source_mix_query_is_within_tolerance_of_every_target(spark):
    # Use sf0.01 because, in the smallest sample, one document can exceed its source's entire target.
    result_df = source_mix(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    assert result_df.filter("taken > 3 * size").count() == 0
    source_totals = collect_rows(
        result_df.groupBy("source", "target").agg(F.sum("taken"), F.sum("size"))
    )
    assert sum(target for _, target, _, _ in source_totals) == pytest.approx(
        sum(row[3] for row in source_totals)
    )
    assert all(
        sampled_words == pytest.approx(target, rel=0.1)
        for _, target, sampled_words, _ in source_totals
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()

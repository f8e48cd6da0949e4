import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelspark.llm import decontamination
from panelspark.llm.bloom import BloomFilter
from panelspark.llm.decontamination import (
    WindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from panelspark.llm.definitions import BENCHMARK_OVERLAP_SQL
from panelspark.llm.queries import benchmark_overlap
from panelspark.llm.texts import TextBatch, WordBatch
from tests.helpers import assert_rows_equal, assert_table_equal, make_df, run_sql
from tests.llm.builders import make_documents_df, reference_tokenize, generate_text

ITEMS_SCHEMA = "item_id long, text string"
parametrize_join_strategy = pytest.mark.parametrize("broadcast_bytes", [0, 10**6])


def brute_force_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    doc_tokens = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = reference_tokenize(item_text)
        ngram_size = min(len(item_tokens), window_size)
        ngrams = {
            tuple(item_tokens[i : i + ngram_size])
            for i in range(len(item_tokens) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_tokens) - ngram_size + 1):
            if tuple(doc_tokens[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@parametrize_join_strategy
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)

    def random_text(max_words: int) -> str:
        vocabulary = ["a", "B", "É", "é", "longer_than_8", "x9" * 9]
        tokens = rng.choices(vocabulary, k=rng.randint(0, max_words))
        return "".join(
            token + rng.choice([" ", ", ", "\n", "\0", "-"]) for token in tokens
        )[:-1]

    items = [(n, random_text(8)) for n in range(8, 14)] + [
        (2, "b a"),
        (2, "é É é"),
        (None, "a a a"),
    ]
    items += [(20, None), (21, ""), (22, "?!"), (23, "b a")]
    rows = [(n, random_text(25)) for n in range(150)]
    rows += [
        (None, "b a"),
        (1, None),
        (1, ""),
        rows[5],
        (200, generate_text(200_000, 0) + " B, a"),
    ]
    benchmark_df = make_df(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df, 4, broadcast_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_hash_collision_is_not_a_match():
    index = WindowIndex.of([("1", b"one two")], 10)
    colliding_index = replace(
        index, hashes=WindowIndex.of([("1", b"six ten")], 10).hashes
    )
    assert (
        np.size(
            colliding_index.occurrences(
                WordBatch.of(TextBatch.of(pa.array(["six ten"])))
            )
        )
        == 0
    )


def test_bloom_filter_false_positive_is_not_a_match(spark, monkeypatch):
    monkeypatch.setattr(
        BloomFilter, "of", lambda df: BloomFilter(np.zeros((1, 1)), probes=0)
    )
    docs_df = make_documents_df(spark, [(1, "one two"), (2, "two one")])
    items = [(7, "One, two")]
    result_df = find_contamination(
        docs_df, make_df(spark, items, ITEMS_SCHEMA), broadcast_bytes=0
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_hit", "item_ids"), [(1, 2, ["7"]), (2, 0, [])]
    )


def test_large_benchmark_materializes_only_matching_rows(
    spark, sample_dir, monkeypatch
):
    materialized = {}
    original_materialize = decontamination.materialize

    def materialize_spy(df, name):
        materialized[name] = original_materialize(df, name)
        return materialized[name]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    input_dfs = [
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    ]
    broadcast_df, bloom_df = (
        find_contamination(*input_dfs, broadcast_bytes=threshold)
        for threshold in (10**6, 0)
    )
    assert bloom_df.dtypes == broadcast_df.dtypes
    assert sorted(bloom_df.collect()) == sorted(broadcast_df.collect())
    assert (
        materialized["suspects"].count() == broadcast_df.filter("n_hit > 0").count() > 0
    )


@parametrize_join_strategy
def test_removes_spans_or_documents_and_preserves_other_columns(spark, broadcast_bytes):
    passage = generate_text(12, 1)
    join_options = {"broadcast_bytes": broadcast_bytes}
    benchmark_df = make_df(spark, [(1, passage)], ITEMS_SCHEMA)
    rows = [
        (1, f"Début: {passage.replace('a', 'A')}! Fin."),
        (2, generate_text(9, 1)),
        (3, None),
    ]
    conflicting_cols = {name: lit(0) for name in ("row", "spans", "n_hit", "a.b")}
    docs_df = make_documents_df(spark, rows).withColumns(conflicting_cols)
    clean_rows = [(*row, 0, 0, 0, 0) for row in rows[1:]]
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df, **join_options), clean_rows
    )
    decontaminated_df = remove_contaminated_spans(docs_df, benchmark_df, **join_options)
    assert_rows_equal(
        decontaminated_df, [(1, "Début: ! Fin.", 0, 0, 0, 0), *clean_rows]
    )
    result_df = find_contamination(docs_df, benchmark_df, **join_options)
    assert_rows_equal(result_df.select("row", "n_hit"), [(0, 12), (0, 0), (0, 0)])


@parametrize_join_strategy
def test_handles_empty_tables(spark, broadcast_bytes):
    docs_df = make_documents_df(spark, [(1, "a b")])
    join_options = {"broadcast_bytes": broadcast_bytes}
    for items_without_words in [], [(1, "?!")]:
        result_df = find_contamination(
            docs_df, make_df(spark, items_without_words, ITEMS_SCHEMA), **join_options
        )
        assert_rows_equal(result_df, [(1, "a b", 2, 0, [], [])])
    benchmark_df = make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    assert (
        drop_contaminated(
            make_documents_df(spark, []), benchmark_df, **join_options
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = run_sql(BENCHMARK_OVERLAP_SQL, sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_table_equal(benchmark_overlap(spark, sample_dir), expected)

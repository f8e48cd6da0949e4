"""Test periodic run detection against a brute-force reference that checks every period."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelspark.llm import periodic_runs
from panelspark.llm.periodic_runs import find_periodic_runs
from panelspark.llm.queries import summarize_periodic_runs
from tests.helpers import collect_rows
from tests.llm.builders import make_documents_df, generate_text


def brute_force_runs(words, min_length=24, min_repeats=3):
    """Return (start, length, period) for every run, keeping the smallest period for each span."""
    _, words = np.unique(np.array(words, object), return_inverse=True)
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate([[False], words[period:] == words[:-period], [False]])
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end + period - start >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def collapsed(words, runs):
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped_indices)


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(["a", "A", "b", "é b", "\x00"], k=rng.randint(1, 3))
    parts = [generate_nested_repeats(rng, depth - 1) for _ in range(rng.randint(1, 2))]
    return [word for part in parts for word in part * rng.randint(1, 5)]


pieces = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)
)


@given(st.lists(pieces, max_size=6), st.integers(2, 12), st.integers(2, 4))
@settings(max_examples=300, deadline=None)
def test_finds_every_run_exactly_once(parts, min_length, min_repeats):
    words = [word for pattern, repeats in parts for word in pattern * repeats]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_BLOCK", 2)
        runs = periodic_runs._find_runs(
            np.array(words, np.int64), min_length, min_repeats
        )
    assert list(zip(*runs[[0, 2, 1]].tolist())) == brute_force_runs(
        words, min_length, min_repeats
    )


def test_runs_match_brute_force_including_edge_cases(spark):
    rng, fibonacci = random.Random(5), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        rng.choice([" ", "\t\n", "\v\f\r"]).join(generate_nested_repeats(rng, 3))
        for _ in range(80)
    ]
    texts += [
        None,
        "",
        " \n",
        "a",
        "a " * 23,
        "a " * 24,
        "a " * 24,
        " ".join(fibonacci[-1]),
    ]
    rows = [(i % 70 or None, text) for i, text in enumerate(texts)]
    results = find_periodic_runs(make_documents_df(spark, rows)).collect()
    assert sorted(map(repr, rows)) == sorted(repr(row[:2]) for row in results)
    for row in results:
        words = split_words(row.text)
        runs = brute_force_runs(words)
        assert (row.n_words, row.runs, row.collapsed) == (
            len(words),
            runs,
            collapsed(words, runs),
        )
    assert sum(len(row.runs) > 1 for row in results) > 10


def test_long_text_is_searched_without_truncation(spark):
    prefix = generate_text(100_000, 1)
    text = f"{prefix} {'loop ' * 150_000} pause {'loop ' * 150_000} {'x y z ' * 8}"
    (row,) = find_periodic_runs(make_documents_df(spark, [(1, text)])).collect()
    assert row.runs == [(100_000, 150_000, 1), (250_001, 150_000, 1), (400_001, 24, 3)]
    assert row.collapsed == f"{prefix} loop pause loop x y z"


def test_handles_column_name_collisions_empty_input_and_invalid_min_repeats(spark):
    docs_df = make_documents_df(spark, [(1, "a b " * 12)])
    colliding_df = docs_df.withColumns(
        dict.fromkeys(["runs", "collapsed", "n_words", "start"], lit(7))
    )
    (row,) = find_periodic_runs(colliding_df).collect()
    assert row[2:] == ([(0, 24, 2)], "a b", 24, 7)
    assert (
        find_periodic_runs(docs_df.limit(0)).isEmpty()
        and summarize_periodic_runs(docs_df.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(docs_df, min_repeats=1)


def test_summary_reports_first_run_with_most_repeats(spark):
    text = f"{'a b c ' * 9} {'d e ' * 12} d {'f g h i ' * 12} f g"
    summaries = collect_rows(
        summarize_periodic_runs(
            make_documents_df(spark, [(1, text), (2, None)])
        ).orderBy("doc_id")
    )
    assert [row[:6] for row in summaries] == [
        (1, 3, 27, 25, 2, 12_500),
        (2, 0, *[None] * 4),
    ]
    assert summaries[1][6] == summaries[1][7] and summaries[1][6].startswith("e3b0c442")

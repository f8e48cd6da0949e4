import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelspark.llm.queries import repeated_passages
from panelspark.llm.repeats import remove_repeated_spans, find_repeats
from panelspark.llm.suffix_array import build_suffix_array
from panelspark.llm.suffix_order import compute_suffix_ranks
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.builders import make_documents_df, replace_random_words, generate_text


def brute_force_repeats(
    rows: list[tuple], window: int = 50
) -> list[tuple[int, list, bytes]]:
    """Return each row's ID, repeated spans and remaining bytes by indexing every byte window."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    results = []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window]] < doc_id
            ):
                repeat_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", repeat_mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_repeat in zip(data, repeat_mask) if not is_repeat),
            )
        )
    return results


@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 2), max_size=90),
    st.sampled_from([1, 2**29]),
    st.integers(1, 3),
)
def test_suffix_array_matches_naive_sort(symbols, scale, repeats):
    text = [symbol * scale for symbol in symbols] * repeats
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text, np.int32)).tolist() == expected


@pytest.mark.slow
def test_distributed_suffix_ranks_match_naive_sort(spark):
    text = list(b"abaababaabaababa")
    order = sorted(range(len(text)), key=lambda start: text[start:])
    ranks = compute_suffix_ranks(
        make_df(spark, list(enumerate(text)), "place long, symbol long"), len(text)
    )
    assert_rows_equal(
        ranks, [(position, rank) for rank, position in enumerate(order, 1)]
    )


@pytest.mark.parametrize(
    ("bucket_bytes", "join"),
    [
        (3000, "BroadcastHashJoin"),
        (1 << 19, "BroadcastHashJoin"),
        (1 << 19, "SortMergeJoin"),
        pytest.param(None, "BroadcastHashJoin", marks=pytest.mark.slow),
    ],
)
def test_find_repeats_matches_brute_force(spark, bucket_bytes, join):
    join_options = {"broadcast_spans": 10} if join == "SortMergeJoin" else {}
    rng = random.Random(0)
    shared_text = generate_text(30, 0)
    long_text = generate_text(12_000, 1)
    texts = [
        f"{generate_text(rng.randint(0, 9), n)} {shared_text[rng.randint(0, 60) :]}"
        for n in range(100)
    ]
    texts += [replace_random_words(generate_text(200, 2), n, n) for n in range(8)] + [
        long_text,
        replace_random_words(long_text, 50, 0),
    ]
    texts += [
        "ab" * 24,
        "ab" * 25,
        "ba" * 25,
        "ab" * 4000,
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
    ]
    texts += [None, "", generate_text(20, 3) * 3, "é" * 25, "é" * 26]
    rows = list(zip(rng.sample(range(-50, 200), len(texts)), texts))
    rows += [
        (None, shared_text),
        (300, generate_text(40, 4)),
        (300, generate_text(40, 4)),
        (300, shared_text),
    ]
    rows += [(301, "p" * 30), (302, "q" * 30), (303, "p" * 30 + "q" * 30)]
    repeats_df = find_repeats(
        make_documents_df(spark, rows), bucket_bytes=bucket_bytes, **join_options
    )
    assert_rows_equal(
        repeats_df.select("doc_id", "spans", "kept"), brute_force_repeats(rows)
    )
    assert join in repeats_df._jdf.queryExecution().executedPlan().toString()


def test_span_removal_preserves_multibyte_characters_and_other_columns(spark):
    # In UTF-8, "é" and "è" share their first byte, and "é" and "©" their last.
    rows = [(1, "é" + "m" * 60 + "é"), (2, "©" + "m" * 60 + "è"), (3, None)]
    colliding_cols = {name: lit(0) for name in ("row", "key", "spans", "data")}
    docs = make_documents_df(spark, rows).withColumns(colliding_cols)
    assert_rows_equal(
        remove_repeated_spans(docs),
        [(*row, 0, 0, 0, 0) for row in (rows[0], (2, "©è"), rows[2])],
    )


@pytest.mark.parametrize("bucket_bytes", [1 << 19, None])
def test_find_repeats_handles_empty_input(spark, bucket_bytes):
    assert (
        find_repeats(make_documents_df(spark, []), bucket_bytes=bucket_bytes).count()
        == 0
    )


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = collect_rows(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    sizes = [len(row[1].encode()) for row in rows]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for size, (doc_id, spans, remaining) in zip(sizes, brute_force_repeats(rows))
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir), expected)

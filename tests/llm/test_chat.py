"""Tests for conversation formatting. All chat turns defined here are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from panelspark.llm.chat import ChatTemplate, format_conversations
from panelspark.llm.queries import chat_texts
from tests.helpers import assert_rows_equal, make_df, collect_rows

CHAT_LOG_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate("[", ":", "]")


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    turns = [("user", "a"), ("assistant", "a"), ("use", "ra")]
    chats = {conv_id: rng.choices(turns, k=rng.randint(1, 5)) for conv_id in range(150)}
    log_rows = [
        (conv_id, index, *turn)
        for conv_id, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    rng.shuffle(log_rows)
    expected = {}
    for conv_id, chat in chats.items():
        prefix_match_ids = [
            other_id for other_id, other in chats.items() if other[: len(chat)] == chat
        ]
        if prefix_match_ids[0] == conv_id and all(
            chats[other_id] == chat for other_id in prefix_match_ids
        ):
            expected[conv_id, len(prefix_match_ids)] = "".join(
                f"[{role}:{text}]" for role, text in chat
            )

    actual = {}
    log_df = make_df(spark, log_rows, CHAT_LOG_SCHEMA).repartition(3)
    parts_df = format_conversations(
        log_df, SHORT_TEMPLATE, turns_per_part, in_parts=True
    )
    for row in parts_df.orderBy("part").collect():
        assert row.n_turns <= turns_per_part
        actual[row.conv_id, row.copies] = (
            actual.get((row.conv_id, row.copies), "") + row.text
        )
    assert actual == expected


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_deduplicates_snapshots_regardless_of_turn_numbering(spark, turns_per_part):
    turn_numbers_by_conv = {
        1: range(5),
        2: range(1021, 1027),
        3: range(1_700_000_000_000, 1_700_000_070_000, 10_000),
        4: range(-3, 4),
        5: [-(2**63), -1, 0, 2**63 - 1],
    }
    log_rows = [
        (conv_id, turn_number, "user", f"line {index}")
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for index, turn_number in enumerate(turn_numbers)
    ]
    result_df = format_conversations(
        make_df(spark, log_rows, CHAT_LOG_SCHEMA),
        SHORT_TEMPLATE,
        turns_per_part,
        in_parts=True,
    )
    parts = result_df.orderBy("part").collect()
    assert {(row.conv_id, row.copies) for row in parts} == {(3, 2)}
    assert [row.n_turns for row in parts] == ([3, 3, 1] if turns_per_part == 3 else [7])
    assert "".join(row.text for row in parts) == "".join(
        f"[user:line {n}]" for n in range(7)
    )


def test_long_conversations_and_duplicate_turns_do_not_cause_splits(spark):
    roles = ("user", "assistant")
    log_rows = [(1, i, roles[i % 2], f"t{i}") for i in range(1026)]
    log_rows += [(2, i * 1000, roles[i % 2], f"s{i}") for i in range(4)] * 300
    rows = (
        format_conversations(
            make_df(spark, log_rows * 2, CHAT_LOG_SCHEMA), SHORT_TEMPLATE
        )
        .orderBy("conv_id")
        .collect()
    )
    assert [row.n_turns for row in rows] == [1026, 4]
    assert rows[0].text == "".join(
        f"[{role}:{text}]" for *_, role, text in log_rows[:1026]
    )
    span_texts = [
        row.text[start:end] for row in rows for start, end in row.trained_spans
    ]
    assert span_texts == [f"{text}]" for *_, text in log_rows[1:1030:2]]


def test_turn_number_ties_are_ordered_by_role(spark):
    log_rows = [(1, 0, "assistant", "A"), (1, 0, "a tool", "T"), (1, 0, "user", "Q")]
    log_rows += [(1, 0, "system", "S"), (2, 0, "user", "Q"), (2, 0, "system", "S")]
    result_df = format_conversations(
        make_df(spark, log_rows, CHAT_LOG_SCHEMA), SHORT_TEMPLATE
    )
    assert_rows_equal(
        result_df.select("text"), [("[system:S][user:Q][assistant:A][a tool:T]",)]
    )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 300_000
    log_rows = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (2, 1, "user", "hi"),
        (2, 5, None, None),
    ]
    log_rows += [(3, 0, "user", "b"), (3, 0, "user", "a"), (3, None, "system", "")]
    log_rows += [(None, 0, "user", "lost"), (4, -1, "user", long_text)]
    conflicting_cols = {name: lit(0) for name in ("part", "turns", "high", "copies")}
    result_df = format_conversations(
        make_df(spark, log_rows, CHAT_LOG_SCHEMA).withColumns(conflicting_cols),
        SHORT_TEMPLATE,
    )
    expected = [
        (2, "[user:hi][:]"),
        (3, "[system:][user:a][user:b]"),
        (4, f"[user:{long_text}]"),
    ]
    assert_rows_equal(result_df.select("conv_id", "text"), expected)
    assert format_conversations(make_df(spark, [], CHAT_LOG_SCHEMA)).count() == 0


def test_trained_spans_match_assistant_messages(spark, sample_dir):
    result_df = chat_texts(spark, sample_dir)
    span_texts = [
        row.text[start:end]
        for row in result_df.collect()
        for start, end in row.trained_spans
    ]
    log_rows = collect_rows(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    assert sorted(span_texts) == sorted(
        f"{text}<|im_end|>\n" for *_, role, text in log_rows if role == "assistant"
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()

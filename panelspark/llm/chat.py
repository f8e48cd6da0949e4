"""Convert chat logs to training texts, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request writes one snapshot of each conversation
per turn. A rolling hash over the turns identifies every prefix of every conversation, so an
anti-join finds the conversations that were never continued. Deduplication uses only the hashes; the
texts are shuffled once, for rendering. Only built-in DataFrame functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    flatten,
    floor,
    greatest,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelspark.llm.frames import join_skewed_groups
from panelspark.sources.workspace import materialize

TURNS_PER_PART = 1024
# Use two independent 64-bit hashes to avoid collisions even with 10^12 prefixes.
_HASH_COLUMNS = ("high", "low")
_PART_KEYS = ["conv_id", "part"]
# Sort order of roles that share a turn number.
_ROLES = ("system", "user", "assistant")


class ChatTemplate(NamedTuple):
    """Delimiters placed before the role, between the role and text, and after the text of a turn."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
    in_parts: bool = False,
) -> DataFrame:
    """Deduplicate and render a chat log with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts, in turn order, are a prefix of a longer one,
    regardless of how either numbers its turns. Among exact duplicates, the smallest id is kept and
    ``copies`` holds their count. The result has one row per conversation, regardless of length, with
    ``conv_id``, ``n_turns``, ``copies``, ``text`` and ``trained_spans``: the half-open character
    ranges of the trained role's messages, including the closing delimiter.

    A conversation with more than ``turns_per_part`` distinct turn numbers is split into parts that
    cover equal ranges of turn numbers. This affects only the query plan, unless ``in_parts`` is set,
    in which case each ``part`` is returned as its own row.

    A null role or text is treated as empty, and duplicate rows count once. Turns with the same
    number are ordered by role (system, user, assistant, then others), first character and hash;
    null turn numbers sort first. Rows with a null ``conv_id`` are dropped. Empty input produces
    empty output, and extra columns are ignored.
    """
    turns_df = _prepare_turns(log_df, turns_per_part)
    digests = col("turns.digest").alias("digests")
    parts_df = materialize(
        _group_turns_by_part(turns_df).select(*_PART_KEYS, digests), "chat_parts"
    )
    terms_df = materialize(_compute_hash_terms(parts_df), "chat_terms")
    conv_hashes_df = terms_df.groupBy("conv_id").agg(
        *(bit_xor(h).alias(h) for h in _HASH_COLUMNS)
    )
    deduped_df = conv_hashes_df.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    maximal_df = deduped_df.join(
        _compute_prefix_hashes(terms_df), list(_HASH_COLUMNS), "left_anti"
    )
    part_counts_df = parts_df.select(
        *_PART_KEYS, count("*").over(Window.partitionBy("conv_id")).alias("parts")
    )
    selected_df = part_counts_df.join(maximal_df.select("conv_id", "copies"), "conv_id")
    rendered_df = _render_parts(
        _group_turns_by_part(turns_df, "text").join(
            materialize(selected_df, "chat_wanted"), _PART_KEYS
        ),
        template,
    )
    if in_parts:
        return rendered_df.drop("parts")
    single_part_df = rendered_df.filter("parts = 1").drop("part", "parts")
    return single_part_df.unionByName(_concat_parts(rendered_df.filter("parts > 1")))


def _prepare_turns(log_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a ``part`` and add a ``digest`` of its role and full text."""
    message_cols = (
        coalesce(col(name), lit("")).alias(name) for name in ("role", "text")
    )
    turns_df = log_df.select("conv_id", "turn", *message_cols).dropna(subset="conv_id")
    turn_number = col("turn").cast("double")
    conv_stats_df = turns_df.groupBy("conv_id").agg(
        count("*").alias("rows"),
        count_distinct("turn").alias("numbers"),
        F.min(turn_number).alias("first"),
        F.max(turn_number).alias("last"),
    )
    long_convs_df = materialize(
        conv_stats_df.filter(col("numbers") > turns_per_part), "long_chats"
    )
    step = greatest((col("last") - col("first")) / (col("numbers") - 1), lit(1))
    part = coalesce(
        floor((turn_number - col("first")) / (step * turns_per_part)), lit(0)
    )
    digest = struct(*(xxhash64(lit(h), "role", "text").alias(h) for h in _HASH_COLUMNS))
    return join_skewed_groups(turns_df, long_convs_df, ["conv_id"], "left").withColumns(
        {"part": part, "initial": F.ascii("text"), "digest": digest}
    )


def _group_turns_by_part(turns_df: DataFrame, *extra_fields: str) -> DataFrame:
    """Collect each part's distinct ``turns`` in sorted order; ``extra_fields`` do not affect it."""
    role_rank = array_position(array(*map(lit, _ROLES), "role"), col("role")).cast(
        "tinyint"
    )
    turn = struct(
        "turn", role_rank.alias("rank"), "role", "initial", "digest", *extra_fields
    )
    return turns_df.groupBy(*_PART_KEYS).agg(
        sort_array(collect_set(turn)).alias("turns")
    )


def _compute_hash_terms(parts_df: DataFrame) -> DataFrame:
    """Compute each part's rolling hash ``terms`` and their XOR.

    Each term hashes a turn's digest with its position in the full conversation, so it does not
    depend on the part boundaries.
    """
    part_window = Window.partitionBy("conv_id").orderBy("part")
    offsets_df = parts_df.select(
        *_PART_KEYS,
        _aggregate_preceding(F.sum(size("digests")), part_window).alias("offset"),
    )

    def hash_term(digest: Column, position: Column) -> Column:
        return struct(
            *(
                xxhash64(digest[h], col("offset") + position).alias(h)
                for h in _HASH_COLUMNS
            )
        )

    zero = lit(0).cast("long")
    part_hashes = {
        h: aggregate(f"terms.{h}", zero, lambda acc, x: acc.bitwiseXOR(x))
        for h in _HASH_COLUMNS
    }
    with_offsets_df = parts_df.select(*_PART_KEYS, "digests").join(
        offsets_df, _PART_KEYS
    )
    return with_offsets_df.select(
        *_PART_KEYS, transform("digests", hash_term).alias("terms")
    ).withColumns(part_hashes)


def _compute_prefix_hashes(terms_df: DataFrame) -> DataFrame:
    """Return the distinct hashes of all proper prefixes; a shared prefix yields a single row."""
    part_window = Window.partitionBy("conv_id").orderBy("part")
    turn_window = Window.partitionBy(*_PART_KEYS).orderBy("place")
    part_prefixes_df = terms_df.select(
        *_PART_KEYS,
        *(
            _aggregate_preceding(bit_xor(h), part_window).alias(h)
            for h in _HASH_COLUMNS
        ),
    )
    turns_df = (
        terms_df.select(*_PART_KEYS, "terms")
        .join(part_prefixes_df, _PART_KEYS)
        .select(*_PART_KEYS, *_HASH_COLUMNS, posexplode("terms").alias("place", "term"))
    )
    running_xor = {
        h: _aggregate_preceding(bit_xor(f"term.{h}"), turn_window)
        for h in _HASH_COLUMNS
    }
    return turns_df.select(
        *(col(h).bitwiseXOR(running_xor[h]).alias(h) for h in _HASH_COLUMNS)
    ).distinct()


def _aggregate_preceding(agg_expr: Column, window: WindowSpec) -> Column:
    """Aggregate over the preceding rows of the window, returning 0 if there are none."""
    return coalesce(
        agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    opening, separator, closing, trained_role = map(lit, template)

    def render_turn(turn: Column) -> Column:
        return concat(opening, turn["role"], separator, turn["text"], closing)

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(concat(opening, turn["role"], separator))
        end = start + length(turn["text"]) + length(closing)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial_acc = struct(
        lit(0).cast("long").alias("length"),
        array().cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    return parts_df.select(
        "conv_id",
        "part",
        "parts",
        size("turns").alias("n_turns"),
        "copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )


def _concat_parts(rendered_df: DataFrame) -> DataFrame:
    def shift_span(span: Column) -> Column:
        return struct(
            *((span[field] + col("offset")).alias(field) for field in ("start", "end"))
        )

    offset = _aggregate_preceding(
        F.sum(length("text")), Window.partitionBy("conv_id").orderBy("part")
    )
    part = struct("part", "text", transform("trained_spans", shift_span).alias("spans"))
    sorted_parts = sort_array(collect_list(part))
    return (
        rendered_df.withColumn("offset", offset)
        .groupBy("conv_id", "copies")
        .agg(
            F.sum("n_turns").cast("int").alias("n_turns"),
            array_join(sorted_parts["text"], "").alias("text"),
            flatten(sorted_parts["spans"]).alias("trained_spans"),
        )
    )

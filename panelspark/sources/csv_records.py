"""Parallel record boundary detection for CSV files of any size, including multiline fields.

Files are read line by line, in input splits. Whether a line starts inside quotes depends on earlier
lines, but its end state can be computed for both cases: most lines preserve the quote state, some
toggle it, and some reset it to a fixed value. The state of each line then follows from the running
parity of toggles since the last reset. This prefix scan runs within each split and then across
splits, and only on the few lines that affect the state. Only the lines of multiline records are
shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from panelspark.sources.workspace import materialize

# Without a limit, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_LINES = 100_000

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
# Only a leading quote opens a quoted field, so a stray quote cannot affect other lines.
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_SPLIT_KEY = ["file", "split"]


def read_records(
    spark: SparkSession, path: str, max_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read a file or directory into one row per record: ``file``, 1-based ``first_line``, ``text``.

    Accepts LF and CRLF line endings and skips blank lines between records. ``is_header`` flags each
    file's first record. Records longer than ``max_lines`` lines are split into chunks: the first
    has an unclosed quote, and the others are flagged with ``is_rest``.
    """
    lines = materialize(_read_lines(spark, path), "csv_lines")
    splits = materialize(_summarize_splits(lines), "csv_splits")
    lines = lines.join(splits, _SPLIT_KEY).withColumn(
        "line", col("id") + col("id_to_line")
    )
    records = lines.withColumns({"first_line": col("line"), "is_rest": lit(False)})
    if not splits.filter("opens_quotes").isEmpty():
        multiline_ids = materialize(
            _find_multiline_record_lines(lines), "csv_long_records"
        )
        single_line_records = records.join(multiline_ids, "id", "left_anti")
        multiline_records = _assemble_records(
            lines.join(multiline_ids, "id"), max_lines
        )
        records = single_line_records.select(*multiline_records.columns).unionByName(
            multiline_records
        )
    return records.selectExpr(
        "file",
        "first_line",
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS text",
        "first_line = header_line AS is_header",
        "is_rest",
    ).filter("text != ''")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, flagging whether each ends inside quotes for both possible start states."""
    text = col("value")
    has_quote = text.contains('"')
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("id"),
        text.alias("text"),
        (has_quote & text.rlike(_ENDS_IN_QUOTES_PATTERN)).alias("from_outside"),
        (~has_quote | concat(lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)).alias(
            "from_inside"
        ),
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split, whose line ids are consecutive from ``first_id`` to ``last_id``."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min(when(~col("text").isin("", "\r"), col("id"))).alias("first_filled"),
        bool_or("from_outside").alias("opens_quotes"),
    )
    line_offset = coalesce(
        F.sum("lines").over(_preceding_rows_window(["file"], "split")), lit(0)
    )
    header_line = F.min(col("first_filled") + col("id_to_line"))
    return (
        splits.withColumn("id_to_line", line_offset + 1 - col("first_id"))
        .withColumn("header_line", header_line.over(Window.partitionBy("file")))
        .drop("lines", "first_filled")
    )


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return the ``id`` of each line in a multiline record and the record's start line (``opens``)."""
    # Each marker covers its own line and the state-preserving lines up to the next marker.
    markers = lines.filter("from_outside OR NOT from_inside OR id = first_id").drop(
        "text"
    )
    next_id = lead("id").over(Window.partitionBy(*_SPLIT_KEY).orderBy("line"))
    last_line = coalesce(next_id - 1, "last_id") + col("id_to_line")
    markers = materialize(markers.withColumn("last_line", last_line), "csv_marks")

    markers = _with_preceding_aggregate(
        markers, "flips", F.sum, "int(from_outside AND NOT from_inside)"
    )
    # Encode the last line that reset the state, with (state - flips) mod 2 in the low bit.
    reset_expr = (
        "if(from_outside = from_inside, 2 * line + (int(from_inside) + flips) % 2, 0)"
    )
    markers = _with_preceding_aggregate(markers, "decided", F.max, reset_expr)
    markers = markers.withColumn("inside", expr("(decided + flips) % 2 = 1"))
    markers = _with_preceding_aggregate(markers, "opens", F.max, "if(inside, 0, line)")
    ends_in_quotes = "if(inside, from_inside, from_outside)"
    return markers.filter("inside OR from_outside").selectExpr(
        "if(inside, opens, line) AS opens",
        f"explode(sequence(id, if({ends_in_quotes}, last_line - id_to_line, id))) AS id",
    )


def _with_preceding_aggregate(
    markers: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value_expr: str,
) -> DataFrame:
    """Add the sum or max of ``value_expr`` over the file's preceding markers, defaulting to 0."""
    values_df = markers.withColumn(output_col, expr(value_expr))
    split_aggs = values_df.groupBy(*_SPLIT_KEY).agg(
        agg_func(output_col).alias(output_col)
    )
    across_splits = agg_func(output_col).over(_preceding_rows_window(["file"], "split"))
    within_split = agg_func(output_col).over(_preceding_rows_window(_SPLIT_KEY, "line"))
    carry_df = split_aggs.select(*_SPLIT_KEY, across_splits.alias("carried"))
    local_agg = coalesce(within_split, lit(0))
    carry = coalesce("carried", lit(0))
    combined = local_agg + carry if agg_func is F.sum else greatest(local_agg, carry)
    return (
        values_df.join(carry_df, _SPLIT_KEY)
        .withColumn(output_col, combined)
        .drop("carried")
    )


def _preceding_rows_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assemble_records(lines: DataFrame, max_lines: int) -> DataFrame:
    chunk_index = expr(f"(line - opens) div {max_lines}").alias("piece")
    sorted_lines = sort_array(collect_list(struct("line", "text")))
    chunks = lines.groupBy("file", "header_line", "opens", chunk_index).agg(
        F.min("line").alias("first_line"),
        array_join(sorted_lines["text"], "\n").alias("text"),
    )
    return chunks.withColumn("is_rest", col("piece") > 0).drop("opens", "piece")

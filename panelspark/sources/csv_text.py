"""Parse entire CSV files stored in a string column, each with its own header.

Spark's CSV reader requires files on disk with a single schema, and ``from_csv`` requires one record
per row, so records and fields are extracted with non-backtracking regular expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD_PATTERN = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_PATTERN = f"(?>{_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_WELL_FORMED_PATTERN = rf"\A{_RECORD_PATTERN}(?:\r?\n{_RECORD_PATTERN})*+\z"


def parse_csv_text(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``header`` (the first record's fields) and the remaining ``records``.

    Both are null if the quoting is malformed or the file has no records. A byte order mark and
    empty lines are ignored.
    """
    text = regexp_replace("content", "\\A\ufeff", "")
    lines = array_remove(
        regexp_extract_all(text, lit(rf"({_RECORD_PATTERN})(?:\r?\n|\z)")), ""
    )
    header_record = get("_lines", 0)
    return (
        files_df.withColumn("_lines", when(text.rlike(_WELL_FORMED_PATTERN), lines))
        .withColumn("header", _extract_fields(header_record))
        .withColumn(
            "records",
            when(header_record.isNotNull(), F.slice("_lines", 2, size("_lines"))),
        )
        .drop("content", "_lines")
    )


def explode_csv_records(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per record, with a 1-based ``record_no`` and ``fields`` (each null if empty)."""
    records = parsed_df.select(*keep, posexplode("records").alias("_index", "_record"))
    return records.select(
        *keep,
        (col("_index") + 1).alias("record_no"),
        _extract_fields(col("_record")).alias("fields"),
    )


def parse_record_fields(record: Column) -> Column:
    """Split a record into fields, or return null on malformed quoting. Empty fields may be null."""
    parsed_fields = when(
        record.rlike(rf"\A{_RECORD_PATTERN}\z"), _extract_fields(record)
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def _extract_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    comma_terminated = concat(record, lit(","))
    return transform(
        regexp_extract_all(comma_terminated, lit(f"({_FIELD_PATTERN}),")), unquote
    )

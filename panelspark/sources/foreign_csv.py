"""Read external CSV files, resolving columns by header name and casting without silent data loss.

A record is rejected with a ``status`` if its quoting is malformed (``broken_quoting``), if it has
more or fewer fields than its header (``surplus_fields``, ``missing_fields``), or if a value fails
to cast (``bad_number``, ``bad_value``). Files of any size are read in input splits.
"""

import csv
import io
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    nullif,
    regexp_extract,
    row_number,
    struct,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from panelspark.operators.balance import estimate_partition_count
from panelspark.operators.columns import MissingColumnError, alias_columns, union_all
from panelspark.sources.csv_records import read_records
from panelspark.sources.csv_text import parse_record_fields
from panelspark.sources.quarantine import quarantine, quarantine_path
from panelspark.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_folder,
    scratch_space,
    store_parquet,
)

logger = logging.getLogger(__name__)

# Each distinct header adds a branch to the query plan.
MAX_HEADERS = 200
# Record numbers are computed within chunks of this many lines.
LINES_PER_STRETCH = 20_000
# Accepted formats per type; Spark's casts also accept strings like "12d" or "2020-01-01 oops".
# Integer columns with missing values are often exported with a zero fraction, such as "1.0".
_TYPE_PATTERNS = {
    IntegralType: r"([-+]?[0-9]+)(?:\.0*)?",
    FractionalType: r"(?i)([-+]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[-+]?\d++)?|inf|infinity)|nan)",
    DateType: r"([-+]?\d{4,}-\d\d?-\d\d?)(?:[ T]00:00(?::00(?:\.0*)?)?Z?)?",
}
_INFERRED_TYPES = (LongType(), DoubleType(), DateType(), TimestampType())


def read_external_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a file or directory, resolving columns by each file's header. Empty fields are null.

    Columns in ``schema`` come first, in schema order and with their declared types; the others
    remain strings. Without a schema, types are inferred. Rejected records are quarantined under
    ``output_dir`` with their line number, reason and raw text, or raise an error if ``strict``.
    """
    validated_df = validate_csv(spark, path, schema)
    _quarantine_rejected_records(validated_df, path, output_dir, strict)
    return validated_df.filter("status = 'ok'").select("values.*")


def load_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load CSV files into the table ``<output_dir>/accepted``, requiring every ``schema`` column.

    Rejected records are quarantined, or raise an error if ``strict``. Returns every record with its
    ``file``, 1-based ``record_no``, ``first_line`` and ``status``, plus its values if ``ok``.
    """
    resolved_dir = resolve_output_folder(spark, output_dir)
    validated_df = validate_csv(
        spark, path, schema, required=StructType.fromDDL(schema).names
    )
    _quarantine_rejected_records(validated_df, path, resolved_dir, strict)
    store_parquet(
        validated_df.filter("status = 'ok'").select("values.*"),
        f"{resolved_dir}/accepted",
    )
    numbered_df = _with_record_numbers(validated_df)
    return numbered_df.select("file", "record_no", "first_line", "status", "values.*")


def validate_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return a materialized table of all records with their ``file``, ``first_line`` and ``status``.

    Valid (``ok``) records have a ``values`` struct; rejected ones have a ``reason`` and raw ``text``.
    """
    result_path = scratch_folder(spark, "csv")
    with scratch_space():
        return store_parquet(
            _validate_records(spark, path, schema, required), result_path
        )


def _with_record_numbers(validated_df: DataFrame) -> DataFrame:
    """Add ``record_no``, sorting in chunks so that larger files need more tasks, not larger ones."""
    chunk_key = ["file", "stretch"]
    records = validated_df.withColumn(
        "stretch", expr(f"first_line div {LINES_PER_STRETCH}")
    )
    running_count = F.sum("count").over(Window.partitionBy("file").orderBy("stretch"))
    offset = (running_count - col("count")).alias("before")
    chunk_offsets = records.groupBy(*chunk_key).count().select(*chunk_key, offset)
    row_num = row_number().over(Window.partitionBy(*chunk_key).orderBy("first_line"))
    ranked_df = records.repartition(
        estimate_partition_count(validated_df), *chunk_key
    ).withColumn("place", row_num)
    return ranked_df.join(chunk_offsets, chunk_key).withColumn(
        "record_no", col("before") + col("place")
    )


def _validate_records(
    spark: SparkSession, path: str, schema: str | None, required: Sequence[str]
) -> DataFrame:
    records, names = _align_fields_by_name(read_records(spark, path), path, required)
    raw_cols = {name: nullif(get("fields", i), lit("")) for i, name in enumerate(names)}
    types = (
        _infer_types(records, raw_cols)
        if schema is None
        else _declared_types(schema, names)
    )
    # Each raw value is referenced many times, so extract it once in a separate projection.
    records = records.withColumns(
        {f"_text{i}": raw_cols[name] for i, name in enumerate(names)}
    )
    raw_cols = {name: col(f"_text{i}") for i, name in enumerate(names)}
    typed_cols = {
        name: _strict_cast(raw_cols[name], data_type)
        for name, data_type in types.items()
    }
    values = struct(
        *alias_columns(
            typed_cols
            | {name: raw_cols[name] for name in names if name not in typed_cols}
        )
    )

    def error_when(condition: Column, status: str, reason: Column | str) -> Column:
        error_fields = {"status": lit(status), "reason": lit(reason)}
        return when(condition, struct(*alias_columns(error_fields)))

    field_count_reason = format_string(
        "%d fields under a header of %d", "found", "expected"
    )
    errors = [
        error_when(
            col("found").isNull(),
            "broken_quoting",
            "a quote is not closed at a field's end",
        ),
        error_when(
            col("found") > col("expected"), "surplus_fields", field_count_reason
        ),
        error_when(
            col("found") < col("expected"), "missing_fields", field_count_reason
        ),
        *(
            error_when(
                raw_cols[name].isNotNull() & col("values")[name].isNull(),
                "bad_number" if isinstance(data_type, NumericType) else "bad_value",
                f"{name} does not convert",
            )
            for name, data_type in types.items()
        ),
    ]
    is_rejected = col("fault").isNotNull()
    validated_df = records.withColumn("values", values).withColumn(
        "fault", coalesce(*errors)
    )
    return validated_df.select(
        "file",
        "first_line",
        coalesce("fault.status", lit("ok")).alias("status"),
        "fault.reason",
        when(is_rejected, col("text")).alias("text"),
        when(~is_rejected, col("values")).alias("values"),
    )


def _align_fields_by_name(
    records: DataFrame, path: str, required: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the data records with ``fields`` aligned to the union of all header names, and those names.

    ``found`` is the record's field count and ``expected`` is its header's field count.
    """
    headers = records.filter("is_header").select("file", col("text").alias("header"))
    distinct_headers = sorted(
        row.header for row in headers.select("header").distinct().take(MAX_HEADERS + 1)
    )
    if not 0 < len(distinct_headers) <= MAX_HEADERS:
        raise MissingColumnError(
            f"{path} must have from 1 to {MAX_HEADERS} different headers"
        )
    names_by_header = {
        header: _normalize_column_names(header) for header in distinct_headers
    }
    all_names = list(
        dict.fromkeys(
            name for header_names in names_by_header.values() for name in header_names
        )
    )

    data_df = records.filter("NOT is_header")
    data_df = data_df.withColumn(
        "fields", when(~col("is_rest"), parse_record_fields(col("text")))
    )
    if len(distinct_headers) > 1:
        data_df = data_df.join(materialize(headers, "csv_headers"), "file")
    branches = []
    for header, header_names in names_by_header.items():
        if missing := [name for name in required if name not in header_names]:
            raise MissingColumnError(
                f"{path}: required columns {missing} are not among {header_names}"
            )
        columns = {"found": array_size("fields"), "expected": lit(len(header_names))}
        if header_names != all_names:
            indices = (
                header_names.index(name) if name in header_names else -1
                for name in all_names
            )
            columns["fields"] = array(*(get("fields", index) for index in indices))
        branch_df = (
            data_df.filter(col("header") == header)
            if len(distinct_headers) > 1
            else data_df
        )
        branches.append(branch_df.withColumns(columns))
    return union_all(branches), all_names


def _normalize_column_names(header: str) -> list[str]:
    """Parse a header, suffixing empty or duplicate names with their index as Spark's reader does."""
    names = next(csv.reader(io.StringIO(header, newline="")))
    unique_names = (name if name and names.count(name) == 1 else None for name in names)
    return [
        name or f"{names[index] or '_c'}{index}"
        for index, name in enumerate(unique_names)
    ]


def _declared_types(schema: str, names: Sequence[str]) -> dict[str, DataType]:
    return {
        field.name: field.dataType
        for field in StructType.fromDDL(schema)
        if field.name in names
    }


def _infer_types(
    records: DataFrame, raw_cols: Mapping[str, Column]
) -> dict[str, DataType]:
    """Infer each column's type as the first candidate that all values in well-formed records cast to."""

    def check_candidate_types(text: Column) -> Column:
        cast_checks = (
            _strict_cast(text, data_type).isNotNull() for data_type in _INFERRED_TYPES
        )
        return array(
            *(bool_and(when(text.isNotNull(), check)) for check in cast_checks)
        )

    results = (
        records.filter("found = expected")
        .agg(*map(check_candidate_types, raw_cols.values()))
        .first()
    )
    return {
        name: _INFERRED_TYPES[castable.index(True)] if any(castable) else StringType()
        for name, castable in zip(raw_cols, results)
    }


def _strict_cast(text: Column, data_type: DataType) -> Column:
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            matched = regexp_extract(text, rf"\A\s*{pattern}\s*\z", 1)
            return (
                when(_can_skip_pattern_check(text, data_type), text)
                .otherwise(matched)
                .try_cast(data_type)
            )
    return text.try_cast(data_type)


def _can_skip_pattern_check(text: Column, data_type: DataType) -> Column:
    """Return whether the cast alone is as strict as the regex, which is several times slower."""
    # If a value starts with a minus or digit and ends with a digit, the only extra format that a
    # cast accepts is a hexadecimal float.
    looks_numeric = text.between("-", ":") & substring(text, -1, 1).between("0", "9")
    if isinstance(data_type, IntegralType):
        return looks_numeric & ~text.contains(".")
    if isinstance(data_type, DoubleType):
        return looks_numeric & ~text.contains("x") & ~text.contains("X")
    return lit(False)


def _quarantine_rejected_records(
    validated_df: DataFrame, path: str, output_dir: str | None, strict: bool
) -> None:
    rejected_df = validated_df.filter("status != 'ok'").drop("values")
    table_name = path.rstrip("/").rpartition("/")[2].replace(".", "_")
    rejected_count = rejected_df.count()
    if rejected_count or output_dir:
        output_dir = resolve_output_folder(validated_df.sparkSession, output_dir)
        quarantine(rejected_df, output_dir, table_name, strict)
    if rejected_count:
        logger.warning(
            "%d records are refused: see %s",
            rejected_count,
            quarantine_path(output_dir, table_name),
        )

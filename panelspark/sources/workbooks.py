"""Load uploaded workbooks into one table. Python workers decode files; Spark selects and casts cells."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelspark.functions.numbers import plain_decimal, whole_number
from panelspark.operators.balance import ensure_min_partitions
from panelspark.sources.headers import Field, field_index
from panelspark.sources.xlsx import read_first_sheet_rows

_DECODED_SCHEMA = """
    header array<string>,
    records array<struct<sheet_row: int, texts: array<string>, numbers: array<double>>>,
    problem string"""
_FILES_PER_BATCH = 16


def decode_workbooks(uploads_df: DataFrame) -> DataFrame:
    """Replace ``content`` with the first sheet's ``header`` (row 1) and its remaining ``records``.

    For an unreadable file, both are null and ``problem`` holds the error message.
    """
    passthrough_schema = uploads_df.drop("content").schema
    decoded_schema = StructType.fromDDL(_DECODED_SCHEMA)
    decoded_type = pa.struct(to_arrow_schema(decoded_schema))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                files = batch.slice(start, _FILES_PER_BATCH)
                sheets = pa.array(
                    map(_read_sheet, files["content"].to_pylist()), decoded_type
                )
                columns = [
                    *files.select(passthrough_schema.names).columns,
                    *sheets.flatten(),
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_schema.names, *decoded_schema.names]
                )

    return ensure_min_partitions(uploads_df).mapInArrow(
        decode_batches, StructType([*passthrough_schema, *decoded_schema])
    )


def explode_sheet_rows(
    decoded_df: DataFrame, fields: Sequence[Field], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode decoded workbooks into one row per record, with ``sheet_row`` and the typed fields."""
    index_cols = [field_index(field).alias(field.name) for field in fields]
    records = decoded_df.select(*passthrough_cols, *index_cols, "records").select(
        "*", inline("records")
    )
    return records.select(
        *passthrough_cols,
        "sheet_row",
        *(_parse_cell(field).alias(field.name) for field in fields),
    )


def _parse_cell(field: Field) -> Column:
    """Return string fields unchanged; parse numeric fields from numeric cells or plain decimal text."""
    index = col(field.name)
    text = get("texts", index)
    if field.type == "string":
        return text
    number = coalesce(get("numbers", index), plain_decimal(text))
    return whole_number(number) if field.type == "int" else number


def _read_sheet(content: bytes) -> dict:
    # Corrupt archives raise many exception types, and a bad upload must not fail the job.
    try:
        rows = list(read_first_sheet_rows(content))
    except MemoryError:
        raise
    except Exception as error:
        return {"problem": f"{type(error).__name__}: {error}"}
    if not rows or rows[0].sheet_row != 1:
        return {"problem": "no header row"}
    return {"header": rows[0].texts, "records": rows[1:]}

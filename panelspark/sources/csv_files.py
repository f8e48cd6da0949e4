"""Lossless read/write helpers for CSV directories (RFC 4180, UTF-8, with headers)."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default value would drop NUL characters in quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Multiline CSV files are not splittable, so cap the number of rows per file.
_MAX_ROWS_PER_FILE = 2_000_000
# Session config: tables with more rows are compressed. Defaults to the spreadsheet row limit.
MAX_UNCOMPRESSED_ROWS_SETTING = "spark.panelspark.csv.maxPlainRows"
_MAX_UNCOMPRESSED_ROWS = 2**20
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


def write_csv(df: DataFrame, path: str, row_count: int = 0) -> None:
    """Overwrite ``path`` with CSV files, writing nulls as empty fields and empty strings as ``""``.

    ``row_count`` is the approximate number of rows. Large tables are gzip-compressed.
    """
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    )
    if row_count > int(
        df.sparkSession.conf.get(
            MAX_UNCOMPRESSED_ROWS_SETTING, str(_MAX_UNCOMPRESSED_ROWS)
        )
    ):
        writer = writer.options(**_GZIP_OPTIONS)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing if a header or value does not match the schema."""
    # Spark only distinguishes empty fields from quoted empty strings with a non-default nullValue.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(path)


def store_csv(df: DataFrame, path: str, row_count: int = 0) -> DataFrame:
    """Overwrite ``path`` with CSV files and return a DataFrame that reads them back."""
    write_csv(df, path, row_count)
    return read_csv(df.sparkSession, path, df.schema)

"""Import raw files from an inbox directory into the upload tables read by the ingest jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, make_valid_utf8, substring_index

from panelspark.operators.series import Series
from panelspark.sources.workspace import store_parquet


def import_files(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Import ``dose/*.xlsx``, ``weather/*.xlsx`` and ``cyclones/*.csv`` into Parquet tables.

    IDs are assigned in file name order. Returns the file count for each kind.
    """
    workbooks = _read_numbered_files(
        spark, inbox, ["dose", "weather"], "*.xlsx", "upload_id"
    )
    storm_lists = _read_numbered_files(
        spark, inbox, ["cyclones"], "*.csv", "file_id"
    ).withColumn("content", make_valid_utf8(col("content").cast("string")))
    tables = [
        store_parquet(workbooks, f"{output_dir}/workbook_uploads.parquet"),
        store_parquet(storm_lists, f"{output_dir}/cyclone_files.parquet"),
    ]
    kinds = tables[0].select("kind").union(tables[1].select("kind"))
    return kinds.groupBy("kind").agg(count("*").alias("files"))


def _read_numbered_files(
    spark: SparkSession, inbox: str, kinds: list[str], pattern: str, id_column: str
) -> DataFrame:
    raw_df = spark.read.load(
        inbox, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    file_name = substring_index("path", "/", -2)
    kind = substring_index(file_name, "/", 1)
    files = raw_df.filter(kind.isin(kinds)).select(
        kind.alias("kind"),
        file_name.alias("file_name"),
        col("modificationTime").alias("uploaded_at"),
        "content",
    )
    numbered_df = Series.of(files, [], ["file_name"]).number_rows(files, id_column)
    return numbered_df.select(id_column, *files.columns)

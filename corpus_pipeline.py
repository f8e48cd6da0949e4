"""Build a token store from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory with the auxiliary tables ``labels`` and ``benchmark``. All stages
but the last return rows of ``docs`` with every column unchanged, regardless of its name. Empty
input produces empty output at every stage. Very long texts are never truncated: a task needs about
twenty times the size of the text in memory.
"""

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.decontamination import drop_contaminated
from panelspark.llm.jaccard import drop_near_duplicates
from panelspark.llm.mixing import mix_sources
from panelspark.llm.quality import filter_by_quality
from panelspark.llm.queries import (
    MIX_CONFIG,
    get_site_columns,
    get_fault_conditions,
    write_and_digest_tokens,
)
from panelspark.llm.texts import limit_arrow_batch_size
from panelspark.operators.balance import ensure_min_partitions
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import new_folder_path, scratch_space, store_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: junk, toxic, null and blank texts.

    Duplicate rows are kept or dropped together. A null id, source or language does not cause a row
    to be dropped.
    """
    labels_df = read_table(spark, sf_dir, "labels")
    return filter_by_quality(
        _spread_for_python_udf(docs),
        labels_df,
        get_fault_conditions(),
        get_site_columns(),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, from each cluster of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Rows with
    null or empty text, or a null id, are not clustered and are always kept.
    """
    return drop_near_duplicates(_spread_for_python_udf(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        _spread_for_python_udf(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Copies keep their ``doc_id``. Duplicate rows are counted individually but sampled together. Null
    and empty texts count as zero words and are sampled at their source's rate.
    """
    return mix_sources(docs, MIX_CONFIG)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize every row, including copies, and write the token ids to a token store.

    A null text is encoded as the end-of-text id alone. Returns each row's ``doc_id``, ``start``,
    ``n_tokens`` and ``ids_crc32`` as read back from the store.
    """
    limit_arrow_batch_size(spark)
    return write_and_digest_tokens(docs, output_dir)


def _spread_for_python_udf(docs: DataFrame) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    return ensure_min_partitions(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    The token store is written to ``output_dir``, or by default to a new subdirectory of the shared
    workspace. A stage's temporary tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    for name, stage in filter_stages:
        with scratch_space():
            docs = store_parquet(
                stage(spark, docs, sf_dir), new_folder_path(spark, name)
            )
    with scratch_space():
        return store_parquet(
            final_stage(spark, docs, sf_dir, output_dir),
            new_folder_path(spark, final_name),
        )

"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    format_string,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from panelspark.llm.chat import format_conversations
from panelspark.llm.decontamination import find_contamination
from panelspark.llm.extraction import extract_text, fit_weights
from panelspark.llm.jaccard import cluster_near_duplicates
from panelspark.llm.mixing import MixConfig, plan_mix
from panelspark.llm.neighbours import build_index
from panelspark.llm.periodic_runs import find_periodic_runs
from panelspark.llm.quality import score_documents
from panelspark.llm.repeats import find_repeats
from panelspark.llm.texts import limit_arrow_batch_size
from panelspark.llm.token_counts import Vocabulary, count_tokens
from panelspark.llm.token_store import read_tokens, write_tokens
from panelspark.llm.tokenizing import resolve_tokenizer_path
from panelspark.llm.toxicity import fit_toxicity
from panelspark.operators.balance import ensure_min_partitions
from panelspark.sources.tables import read_table
from panelspark.sources.workspace import resolve_output_folder

TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_VOCABULARY = "piece_bpe_32k.model"
MIX_CONFIG = MixConfig(weights=(1, 2, 3), share=1.0, max_repeats=3)
NEIGHBOURS, QUERY_STRIDE = 20, 20
TOXICITY_THRESHOLD = 0.7


def get_fault_conditions() -> dict[str, Column]:
    """Map each rejection reason to its condition on the ``labels`` table."""
    return {"junk": col("quality") == 0, "toxic": col("toxic") == 1}


def get_site_columns() -> tuple[Column, Column]:
    """Use source as the host and language as the path, since ``documents`` has no URLs."""
    return col("source"), col("lang")


def write_and_digest_tokens(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back and return each document's offset, length and checksum."""
    store_dir = resolve_output_folder(docs.sparkSession, output_dir)
    write_tokens(docs, store_dir, resolve_tokenizer_path(TOKENIZER), END_ID)
    tokens_df = read_tokens(docs.sparkSession, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token ids of all documents and return each one's offset, length and checksum."""
    return write_and_digest_tokens(
        _read_text_table(spark, data_dir, "documents"), output_dir
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and whether to keep it."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return score_documents(
        docs, labels, get_fault_conditions(), get_site_columns()
    ).drop("row_key")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations, excluding those continued by another conversation."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage and the items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir, "doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its source's target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    return build_index(embeddings, NEIGHBOURS).search(queries, NEIGHBOURS)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, greedy word pieces and unknown words."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(PIECE_VOCABULARY))
    return count_tokens(
        _read_documents(spark, data_dir, "doc_id", "text"), vocabulary
    ).drop("text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_near_duplicates(_read_documents(spark, data_dir, "doc_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans of each document that duplicate passages of earlier documents."""
    repeats_df = find_repeats(
        _read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return repeats_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = _read_text_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = extract_text(ensure_min_partitions(pages), fit_weights(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = _read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(ensure_min_partitions(docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and run and collapsed-text checksums."""

    def max_by_repeats(acc: Column, run: Column) -> Column:
        has_more_repeats = run["length"] * acc["period"] > acc["length"] * run["period"]
        return when(has_more_repeats, run).otherwise(acc)

    def format_run(run: Column) -> Column:
        return format_string("%s,%s,%s\n", run["start"], run["length"], run["period"])

    most_repeated_run = aggregate("runs", get("runs", 0), max_by_repeats)
    runs_df = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "best", most_repeated_run
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ensure_min_partitions(
        _read_text_table(spark, data_dir, "documents").select(*columns or "*")
    )


def _read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, table)

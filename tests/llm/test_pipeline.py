import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from panelspark.llm.token_store import read_tokens
from panelspark.sources.workspace import materialize
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.builders import replace_random_words, generate_text

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(20, 1000)


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = {
        "doc_id": range(40),
        "quality": [int(n < 30) for n in range(40)],
        "toxic": [0] * 40,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_transforms_output_of_previous_stage(spark, data_dir):
    clean = [
        (n, generate_text(80, n), "en", "a" if n < 3 else None, None) for n in range(30)
    ]
    clean += [
        (None, generate_text(80, 50), None, None, 0),
        (51, generate_text(60_000, 51), "en", None, 0),
    ]
    # Deliberately corrupted so that the quality filter drops them.
    low_quality = [
        (n, generate_text(80, n).replace(" ", "### "), "en", "a", 0)
        for n in range(30, 45)
    ]
    low_quality += [(46, None, "en", "a", 0), (47, "", "en", "a", 0)]
    duplicates = [clean[0], (60, clean[1][1], "en", "b", 0)]
    duplicates.append((61, replace_random_words(clean[2][1], 1, 0), "fr", "b", 0))
    contaminated = [(70, f"{generate_text(50, 70)} {PASSAGE}", "en", "b", 0)]
    colliding_columns = {
        name: lit(0) for name in ("row", "rows", "key", "size", "keep")
    }
    docs_df = make_df(
        spark, clean + low_quality + duplicates + contaminated, DOCS_SCHEMA
    ).withColumns(colliding_columns)

    stage_outputs = {}
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_outputs[name] = docs_df.drop(*colliding_columns)
        assert name == "token_ids" or docs_df.columns[5:] == list(colliding_columns)
    assert_rows_equal(stage_outputs["quality"], clean + duplicates + contaminated)
    assert_rows_equal(stage_outputs["near_duplicates"], clean + contaminated)
    assert_rows_equal(stage_outputs["decontamination"], clean)
    assert_rows_equal(stage_outputs["mixing"].filter("source = 'a'"), clean[:3] * 3)
    assert_rows_equal(
        stage_outputs["token_ids"].select("doc_id"),
        collect_rows(stage_outputs["mixing"].select("doc_id")),
    )


def test_downstream_stages_handle_null_empty_and_duplicate_rows(spark, data_dir):
    blank_rows = [(1, None, None, None, None), (2, "", None, None, None)]
    text_rows = [(3, generate_text(30, 3), None, None, None)]
    docs_df = make_df(spark, blank_rows + text_rows * 2, DOCS_SCHEMA)
    stages = dict(STAGES)
    assert_rows_equal(
        stages["near_duplicates"](spark, docs_df, data_dir), blank_rows + text_rows
    )
    assert_rows_equal(
        stages["decontamination"](spark, docs_df, data_dir), blank_rows + text_rows * 2
    )
    assert_rows_equal(
        stages["mixing"](spark, docs_df, data_dir), blank_rows + text_rows * 2
    )
    encoded = collect_rows(
        stages["token_ids"](spark, docs_df, data_dir).orderBy("start")
    )
    assert [row[:3] for row in encoded[:2]] == [(1, 0, 1), (2, 1, 1)]
    assert len(encoded) == 4 and encoded[2][2:] == encoded[3][2:]


def test_empty_input_produces_empty_token_store(spark, data_dir):
    make_df(spark, [], DOCS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).count() == 0


def test_run_writes_contiguous_token_stream(spark, sample_dir, tmp_path):
    result = collect_rows(run(spark, sample_dir, str(tmp_path)).orderBy("start"))
    assert [row[0] for row in result] == sorted(row[0] for row in result)
    assert [row[1] for row in result] == [
        0,
        *(start + size for _, start, size, _ in result[:-1]),
    ]
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)).drop("ids"), [row[:3] for row in result]
    )

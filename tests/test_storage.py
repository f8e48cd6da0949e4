"""Tests for CSV I/O, keyed tables, staged runs and scratch space."""

import csv
import itertools
import struct
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import inf
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from panelspark.jobs import JOBS
from panelspark.operators.together import run_concurrently
from panelspark.sources import filesystem, workspace
from panelspark.sources.csv_files import (
    MAX_UNCOMPRESSED_ROWS_SETTING,
    store_csv,
    write_csv,
)
from panelspark.sources.foreign_csv import read_external_csv
from panelspark.sources.keyed_table import BucketSpec, KeyedTable
from panelspark.sources.quarantine import InvalidRowsError
from panelspark.sources.stages import SUCCESS_MARKER, StagedRun
from panelspark.sources.tables import read_aliases, read_table
from tests.builders import make_timestamp, load
from tests.helpers import assert_rows_equal, make_df, collect_rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    chars = ["", '"', ",", "\\", "\n", "\r", " ", "\t", "#", "é", "\ufeff", "\0"]
    texts = [
        None,
        "x" * 50_000,
        *{"".join(combo) for combo in itertools.product(chars, repeat=3)},
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    assert_rows_equal(
        store_csv(make_df(spark, rows, "a string, n int, b string"), str(tmp_path)),
        rows,
    )


def test_csv_round_trip_preserves_numbers_and_timestamps_exactly(spark, tmp_path):
    doubles = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 2e23, inf, -inf]
    rows = [
        (n, x, date(1000 + n * 97, 10, 10), make_timestamp(n * 1e-11))
        for n, x in enumerate(doubles)
    ]
    stored_df = store_csv(
        make_df(spark, rows, "n int, x double, d date, t timestamp"), str(tmp_path)
    )
    actual = sorted(collect_rows(stored_df))
    assert actual == rows
    assert [struct.pack("d", row[1]) for row in actual] == [
        struct.pack("d", x) for x in doubles
    ]


def test_store_csv_overwrites_existing_output(spark, tmp_path):
    store_csv(spark.range(100), str(tmp_path))
    assert store_csv(spark.range(0), str(tmp_path)).isEmpty()


@pytest.mark.slow
def test_export_is_globally_sorted_in_file_name_order(spark, sample_dir, tmp_path):
    exported_df = JOBS["sorted_csv_export"](spark, sample_dir, str(tmp_path))
    files = sorted(tmp_path.glob("sorted_dose_panel.csv/*.csv"))
    positions = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            positions += [int(record["position"]) for record in csv.DictReader(file)]
    assert len(files) > 1
    assert positions == list(range(1, exported_df.count() + 1))


def test_csv_cast_failures_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    text = "year,month,province\n2019.0,03,a\nsoon,Mar,\n2019.5,1,b\n,May,c\n"
    (tmp_path / "cyclone_events.csv").write_text(text)
    events_df = read_table(spark, str(tmp_path), "cyclone_events", str(tmp_path))
    assert_rows_equal(
        events_df.select("year", "month", "province"),
        [(2019, "03", "a"), (None, "May", "c")],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/cyclone_events_csv")
    reason = "year does not convert"
    expected = [
        (3, "bad_number", reason, "soon,Mar,"),
        (4, "bad_number", reason, "2019.5,1,b"),
    ]
    assert_rows_equal(rejected_df.drop("file"), expected)
    with pytest.raises(InvalidRowsError):
        read_table(spark, str(tmp_path), "cyclone_events", strict=True)


def test_read_aliases_requires_alias_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="province_aliases"):
        read_aliases(spark, str(tmp_path))
    (tmp_path / "province_aliases.csv").write_text(
        "rule_id,old_text,new_text\n10,c,\n9,a,b\n"
    )
    assert read_aliases(spark, str(tmp_path)) == [("a", "b"), ("c", "")]


def test_read_external_csv_preserves_arbitrary_text(spark, tmp_path):
    chars = ["", '"', ",", "\\", "\n", "\r", " ", "\t", "#", "é", "\0"]
    texts = {"".join(combo) for combo in itertools.product(chars, repeat=3)}
    rows = [(text, n, text) for n, text in enumerate(texts)]
    schema = "a string, n int, b string"
    write_csv(make_df(spark, rows, schema), str(tmp_path))
    expected = [(text or None, n, text or None) for text, n, _ in rows]
    assert_rows_equal(read_external_csv(spark, str(tmp_path), schema), expected)


def test_read_external_csv_aligns_headers_and_splits_large_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    lines = "".join(f'{n},"a,""b"\r\n' for n in range(10_000))
    (tmp_path / "plain [1].csv").write_text(f"n,text\r\n{lines}")
    (tmp_path / "broken.csv").write_text('text,n\n"two\nlines",-1\n')
    df = read_external_csv(spark, str(tmp_path), "n int, text string")
    assert_rows_equal(df, [(-1, "two\nlines"), *((n, 'a,"b') for n in range(10_000))])
    assert len(df.inputFiles()) > 5


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ["k"], make_key_value_df(spark).schema, compact_after=2
    )


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "k string, v int")


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, table):
    assert table.read().isEmpty()
    table.upsert(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    table.upsert(
        make_key_value_df(spark, ("a", 3)),
        removed=make_key_value_df(spark, ("a", 0), ("b", 0), ("z", 0)),
    )
    table.upsert(
        make_key_value_df(spark, ("b", 4), ("b", 5)),
        removed=make_key_value_df(spark, ("a", 0)),
    )
    table.upsert(make_key_value_df(spark, ("d", 6)))
    assert_rows_equal(table.read(), [("b", 4), ("b", 5), ("c", 1), ("d", 6)])
    assert_rows_equal(table.read(before=2), [("a", 3), ("c", 1)])
    folders = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert folders == {"000000000002-snapshot", "000000000003-changes"}


def test_single_key_batch_reads_and_compacts_only_its_bucket(spark, tmp_path):
    initial_df = make_key_value_df(spark, *((str(n), 0) for n in range(40)))
    bucket_spec = BucketSpec(["k"], 4)
    table = KeyedTable(
        spark, str(tmp_path), ["k"], initial_df.schema, bucket_spec, compact_after=2
    )
    table.upsert(initial_df)
    for value in (1, 2, 3):
        table.upsert(make_key_value_df(spark, ("7", value)))
    pruned_df = table.read(near=make_key_value_df(spark, ("7", 0)))
    scanned_buckets = {Path(file).parent.name for file in pruned_df.inputFiles()}
    assert len(scanned_buckets) == 1
    assert {
        folder.name for folder in tmp_path.glob("*-snapshot/_bucket=*")
    } == scanned_buckets
    assert_rows_equal(table.read(), [(str(n), 3 * (n == 7)) for n in range(40)])
    with pytest.raises(ValueError, match="made with 4 buckets"):
        KeyedTable(spark, str(tmp_path), ["k"], initial_df.schema).read()


def test_upsert_is_atomic_and_idempotent(spark, table):
    assert table.upsert(make_key_value_df(spark, ("a", 1)), version=0)
    assert not table.upsert(make_key_value_df(spark, ("a", 2)), version=0)
    failing_df = spark.range(9).selectExpr("'a' AS k", "int(raise_error('stop')) AS v")
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.upsert(make_key_value_df(spark, ("a", 3)), version=1)
    assert_rows_equal(table.read(), [("a", 3)])


def test_staged_run_rebuilds_only_incomplete_or_stale_stages(spark, tmp_path):
    def run_stages(setting):
        built = []
        staged_run = StagedRun(spark, str(tmp_path), {"setting": setting})
        for name in "abc":
            assert (
                staged_run.stage(
                    name, lambda: built.append(name) or spark.range(3)
                ).count()
                == 3
            )
        return "".join(built)

    assert run_stages(1) == "abc"
    assert run_stages(1) == ""
    (tmp_path / "b" / SUCCESS_MARKER).unlink()
    assert run_stages(1) == "bc"
    assert run_stages(2) == "abc"


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in file
        for file in workspace.materialize(spark.range(3), "t").inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_tables_even_on_failure(spark, tmp_path):
    def write_scratch_file(name: str) -> str:
        return workspace.materialize(spark.range(1), name).inputFiles()[0]

    retained_files, scoped_files = [write_scratch_file("before")], []
    with pytest.raises(ZeroDivisionError), workspace.scratch_space():
        scoped_files += [
            write_scratch_file("outer"),
            *run_concurrently(spark, [lambda: write_scratch_file("helper")]),
        ]
        with workspace.scratch_space():
            scoped_files.append(write_scratch_file("inner"))
        assert [filesystem.exists(spark, file) for file in scoped_files] == [
            True,
            True,
            False,
        ]
        with ThreadPoolExecutor() as unrelated_pool:
            retained_files.append(
                unrelated_pool.submit(write_scratch_file, "stranger").result()
            )
        retained_files += workspace.store_parquet(
            spark.range(1), f"{tmp_path}/result"
        ).inputFiles()
        raise ZeroDivisionError
    retained_files.append(write_scratch_file("after"))
    assert [
        file for file in retained_files + scoped_files if filesystem.exists(spark, file)
    ] == retained_files


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_large_csv_is_compressed_and_reading_leaves_no_text_copy(
    spark, tmp_path, settings
):
    settings({MAX_UNCOMPRESSED_ROWS_SETTING: "2"})
    rows = [(1, ' Gaza, "São"\r\n\\'), (2, None), (3, "x")]
    schema = "n int, text string"
    assert_rows_equal(
        store_csv(make_df(spark, rows, schema), str(tmp_path), len(rows)), rows
    )
    assert {file.suffix for file in tmp_path.glob("part-*")} == {".gz"}
    scratch_root = Path(workspace.get_shared_folder(spark)) / "panelspark"
    existing_paths = set(scratch_root.glob("csv*"))
    assert_rows_equal(read_external_csv(spark, str(tmp_path), schema), rows)
    assert len(set(scratch_root.glob("csv*")) - existing_paths) == 1

"""Tests for reading hand-edited CSV files. All malformed input here is synthetic test data."""

import csv
import io
import math
import random
from datetime import date

import pytest

from panelspark.jobs import JOBS
from panelspark.operators.columns import MissingColumnError
from panelspark.sources.csv_records import read_records
from panelspark.sources.foreign_csv import load_csv, read_external_csv
from panelspark.sources.quarantine import InvalidRowsError
from tests.helpers import assert_rows_equal

SCHEMA = "report_id bigint, rota1 double, rota2 double, remark string"
MALFORMED_CSV = """\ufeff\r
report_id,rota1,rota2,remark\r
1.0,10,inf,"two\r
lines, ""quoted"" "\r
2,10,20,hello, world
3,1,000,20,x

4,12d,7f,
5,1e3,.5,a 5" pipe
6,10,20
7,10,20,"closed" too early
8,10,20,x,
9,,,""
10,10,20,"never closed
11,10,20,x"""


@pytest.fixture
def small_splits(settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def write(directory, text, name="table.csv"):
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def test_records_across_splits_match_sequential_reader(spark, tmp_path, small_splits):
    rng, expected = random.Random(1), []
    for name in ("first.csv", "second.csv"):
        noise = [
            "".join(rng.choices('ab,"\n', [3, 3, 3, 2, 2], k=6000)) for _ in range(2)
        ]
        text = (
            noise[0] + ',"' + "without quotes, over several splits\n" * 150 + noise[1]
        )
        write(tmp_path, text, name)
        lines = text.split("\n")
        reader = csv.reader(io.StringIO(text))
        start_line = 0
        for fields in reader:
            if fields:
                expected.append(
                    (
                        name,
                        start_line + 1,
                        "\n".join(lines[start_line : reader.line_num]),
                    )
                )
            start_line = reader.line_num
    records = read_records(spark, str(tmp_path))
    actual = records.selectExpr("substring_index(file, '/', -1)", "first_line", "text")
    assert_rows_equal(actual, expected)
    assert records.filter("is_header").count() == 2


def test_single_file_with_quoted_newlines_is_read_in_parallel(
    spark, tmp_path, small_splits
):
    rows = [(n, f'{n},"a"\n{n},b' * (n % 3) or None) for n in range(900)]
    rows[300] = (300, "\n" * 4000)
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("n", "remark"), *rows])
    df = read_external_csv(
        spark, write(tmp_path, buffer.getvalue()), "n int, remark string"
    )
    assert_rows_equal(df, rows)
    assert len(df.inputFiles()) > 10


def test_malformed_records_are_quarantined_with_line_reason_and_text(spark, tmp_path):
    path = write(tmp_path, MALFORMED_CSV)
    output_dir = f"{tmp_path}/out"
    accepted = {
        1: (1, 10.0, math.inf, 'two\r\nlines, "quoted" '),
        5: (5, 1000.0, 0.5, 'a 5" pipe'),
        9: (9, None, None, None),
    }
    line_numbers = [3, 5, 6, 8, 9, 10, 11, 12, 13, 14]
    statuses = (
        """ok surplus_fields surplus_fields bad_number ok missing_fields broken_quoting
        surplus_fields ok broken_quoting""".split()
    )
    expected = [
        (record_no, line, status, *accepted.get(record_no, [None] * 4))
        for record_no, (line, status) in enumerate(zip(line_numbers, statuses), 1)
    ]
    assert_rows_equal(load_csv(spark, path, SCHEMA, output_dir).drop("file"), expected)
    assert_rows_equal(spark.read.parquet(f"{output_dir}/accepted"), accepted.values())
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/table_csv").filter(
        "first_line IN (6, 8)"
    )
    assert_rows_equal(
        quarantined_df.select("reason", "text"),
        [
            ("5 fields under a header of 4", "3,1,000,20,x"),
            ("rota1 does not convert", "4,12d,7f,"),
        ],
    )


def test_strict_mode_and_missing_columns_raise_descriptive_errors(spark, tmp_path):
    path = write(
        tmp_path, "report_id,rota1,rota2,remark\n3,1,000,20,x\n", "dose_reports.csv"
    )
    with pytest.raises(
        InvalidRowsError, match="'first_line': 2, 'status': 'surplus_fields'"
    ):
        load_csv(spark, path, SCHEMA, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()
    with pytest.raises(MissingColumnError, match=r"\['province', 'year', 'mes'\]"):
        JOBS["load_dose_csv"](spark, str(tmp_path))
    with pytest.raises(MissingColumnError, match="headers"):
        load_csv(spark, write(tmp_path, "\n"), SCHEMA)


def test_record_with_unclosed_quote_is_split_at_max_lines(spark, tmp_path):
    records = read_records(spark, write(tmp_path, 'a\n"b' + "\nc" * 6), max_lines=3)
    expected = [
        (1, "a", False),
        (2, '"b\nc\nc', False),
        (5, "c\nc\nc", True),
        (8, "c", True),
    ]
    assert_rows_equal(records.select("first_line", "text", "is_rest"), expected)


def test_infers_schema_from_well_formed_records(spark, tmp_path):
    text = "n,x,on.day,text,,n\n1,2.5,2020-01-31,12d,,a\n2.0,inf,,2020-01-01 oops,,b\nx,y\n"
    df = read_external_csv(spark, write(tmp_path, text))
    assert df.columns == ["n0", "x", "on.day", "text", "_c4", "n5"]
    assert df.orderBy("n0").first() == (1, 2.5, date(2020, 1, 31), "12d", None, "a")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "date",
        *["string"] * 3,
    ]


def test_numeric_looking_strings_are_validated_by_pattern(spark, tmp_path):
    doubles = {"-1.5e3": -1500.0, ".5": 0.5, "+2": 2.0, " 3 ": 3.0}
    doubles |= dict.fromkeys(["0x1p3", "0X1P3", "1d", "1 2", "--1", "/1", "1e"])
    integers = {"-7": -7, "2017.0": 2017, "+8": 8} | dict.fromkeys(
        ["1.5", "1e3", "9" * 11, "1-2"]
    )
    for dtype, cases in ("double", doubles), ("int", integers):
        path = write(
            tmp_path, "text,x\n" + "\n".join(f"{text},{text}" for text in cases), dtype
        )
        accepted = [case for case in cases.items() if case[1] is not None]
        assert_rows_equal(
            read_external_csv(spark, path, f"text string, x {dtype}"), accepted
        )


def test_record_numbering_spreads_large_file_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("panelspark.operators.balance._ROWS_PER_TASK", 100)
    monkeypatch.setattr("panelspark.sources.foreign_csv.LINES_PER_STRETCH", 20)
    records = (
        f'{n},"two\nlines"\n\n' if n % 7 == 0 else f"{n},one\n" for n in range(1, 2001)
    )
    (tmp_path / "long.csv").write_text("id,remark\n" + "".join(records))
    loaded_df = load_csv(spark, f"{tmp_path}/long.csv", "id bigint, remark string")
    rows = loaded_df.selectExpr(
        "id", "record_no", "spark_partition_id() AS task"
    ).toPandas()
    assert len(rows) == 2000 and (rows.record_no == rows.id).all()
    assert rows.task.value_counts().max() < 400

"""Tests for ingesting uploaded workbooks and CSV storm lists. The corrupt files are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from panelspark.jobs import JOBS
from panelspark.plans.ingest.storm_lists import infer_column_types
from panelspark.sources.csv_text import explode_csv_records, parse_csv_text
from tests.builders import (
    DOSE_HEADERS,
    make_timestamp,
    append_input_file,
    load,
    build_workbook,
)
from tests.helpers import assert_rows_equal, make_df

RICH_TEXT = (
    b' t="inlineStr"><is><r><t>Al</t></r><r><t>to</t></r><rPh><t>x</t></rPh></is>'
)
VALID_WORKBOOK = build_workbook(
    [
        [*DOSE_HEADERS, "year"],
        [" Sul ", 7, 2019, "Jan", b"><v>1E2</v>", "7.50", 1999],
        [None, ""],
        [RICH_TEXT, None, "2019.0", 3, "1E2", "n/d"],
        [None, None, 2019.5, None, b' t="b"><v>1</v>', b' t="e"><v>#N/A</v>'],
        [None] * 8 + ["stray note"],
    ],
    shared_strings=True,
)
UPLOADS = [
    ("dose", VALID_WORKBOOK),
    ("dose", VALID_WORKBOOK),
    (
        "dose",
        build_workbook(
            [[*DOSE_HEADERS[:1:-1], None, "province"], [2, 1, "Feb", 2**31, 0, "a"]]
        ),
    ),
    ("dose", build_workbook([DOSE_HEADERS[:3] + ["Mes"], ["a"]])),
    ("dose", build_workbook([[], DOSE_HEADERS])),
    ("dose", VALID_WORKBOOK[:200]),
    ("dose", b""),
    ("other", build_workbook([DOSE_HEADERS])),
]
STORM_LISTS = [
    "\ufeffprovince,Affected areas,month,year,Event Name,Speed_wind_max_kmh\r\n\r\n"
    'x, Súl ,03,2019,"A, ""b""\r\nc",120.5,surplus\r\n'
    "x,Sul,Mar,02019\r\nx,,1,2019\r\nx,Sul,Dec,2020",
    "year,month,province,year\n2018,Jan,Alto,1\n",
    "year,Month\n2018,Jan\n",
    'province,month,year\n"Sul,1,2019\n',
    "\n\n",
]


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("uploads")
    common_fields = {"file_name": "f", "uploaded_at": make_timestamp(0)}
    uploads = [
        common_fields | {"upload_id": n, "kind": kind, "content": content}
        for n, (kind, content) in enumerate(UPLOADS)
    ]
    csv_files = [
        common_fields | {"file_id": n, "content": text}
        for n, text in enumerate(STORM_LISTS)
    ]
    append_input_file(input_dir, "workbook_uploads", pa.Table.from_pylist(uploads))
    append_input_file(input_dir, "cyclone_files", pa.Table.from_pylist(csv_files))
    (input_dir / "province_aliases.csv").write_text("rule_id,old_text,new_text\n")
    return str(input_dir)


def test_workbook_ingest_casts_cells_and_quarantines_invalid_files(
    spark, uploads_dir, tmp_path
):
    valid_rows = [
        (2, " Sul ", "7", 2019, "Jan", 100.0, 7.5),
        (4, "Alto", None, 2019, "3", None, None),
        (5, None, None, None, None, None, None),
        (6, None, None, None, None, None, None),
    ]
    expected = [(upload_id, *row) for upload_id in (0, 1) for row in valid_rows]
    expected.append((2, 2, "a", None, None, "Feb", 1.0, 2.0))
    assert_rows_equal(
        JOBS["dose_workbook_ingest"](spark, uploads_dir, str(tmp_path)), expected
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/dose_workbooks").filter(
        "detail <> ''"
    )
    expected_reasons = [
        (3, "missing_header"),
        (4, "unreadable"),
        (5, "unreadable"),
        (6, "unreadable"),
    ]
    assert_rows_equal(rejected_df.select("upload_id", "reason"), expected_reasons)


def test_cyclone_ingest_casts_fields_and_quarantines_invalid_input(
    spark, uploads_dir, tmp_path
):
    expected = [
        (0, 1, "sul", 2019, 3, 'A, "b"\r\nc', 120.5),
        (0, 4, "sul", 2020, 12, None, None),
        (1, 1, "alto", 2018, 1, None, None),
    ]
    assert_rows_equal(
        JOBS["cyclone_file_ingest"](spark, uploads_dir, str(tmp_path)), expected
    )
    rejected_files_df = spark.read.parquet(
        f"{tmp_path}/quarantine/cyclone_files"
    ).select("file_id", "reason")
    assert_rows_equal(
        rejected_files_df, [(2, "missing_header"), (3, "unreadable"), (4, "unreadable")]
    )
    rejected_records_df = spark.read.parquet(f"{tmp_path}/quarantine/cyclone_records")
    assert_rows_equal(
        rejected_records_df.select("record_no", "reason"),
        [(2, "year"), (3, "province")],
    )


def test_header_check_reports_status_for_every_upload(spark, uploads_dir):
    unreadable = ("unreadable", None, None, None)
    workbook_results = [("ok", 0, 4, None), ("ok", 0, 4, 0), ("ok", 0, 1, None)]
    workbook_results += [("missing_header", 3, 1, None), *[unreadable] * 4]
    csv_results = [
        ("ok", 0, 4, None),
        ("ok", 0, 1, None),
        ("missing_header", 2, 1, None),
    ]
    expected = [("workbook", n, *result) for n, result in enumerate(workbook_results)]
    expected += [
        ("csv", n, *result) for n, result in enumerate(csv_results + [unreadable] * 2)
    ]
    assert_rows_equal(JOBS["upload_header_check"](spark, uploads_dir), expected)


def test_infers_widest_type_per_column(spark):
    files = [(1, "a,,c,d\n-1,1,1,\n02,2.5, 1\n"), (2, "only\n"), (3, ""), (4, '"a"b\n')]
    expected = [
        (1, 1, "a", "integer", 2, 0),
        (1, 2, None, "float", 2, 0),
        (1, 3, "c", "text", 2, 0),
        (1, 4, "d", "empty", 2, 2),
        (2, 1, "only", "empty", 0, 0),
    ]
    assert_rows_equal(
        infer_column_types(make_df(spark, files, "file_id int, content string")),
        expected,
    )


def test_csv_parsing_matches_standard_library(spark, sample_dir):
    rng = random.Random(4)
    tokens = ["a", "é ", ",", ",", "\n", "\r\n", '"', '""', '"q,\n"']
    texts = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        *load(sample_dir, "cyclone_files")["content"].to_pylist(),
        'a,"b""\n"\n' * 50_000,
    ]
    expected = []
    for text_id, text in enumerate(texts):
        try:
            reader = csv.reader(
                io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=True
            )
            records = [
                [field or None for field in record] for record in reader if record
            ]
        except csv.Error:
            records = []
        expected += [
            (text_id, record_no, record) for record_no, record in enumerate(records)
        ]

    parsed_df = parse_csv_text(
        make_df(spark, list(enumerate(texts)), "n int, content string")
    )
    headers_df = parsed_df.select("n", lit(0), "header").dropna()
    assert_rows_equal(headers_df.union(explode_csv_records(parsed_df, ["n"])), expected)

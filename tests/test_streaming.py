"""Tests that streams match batch results regardless of arrival order, batching or restarts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from panelspark.jobs import JOBS
from panelspark.sources.keyed_table import KeyedTable
from tests.builders import (
    DOSE_HEADERS,
    make_timestamp,
    append_input_file,
    load,
    build_workbook,
)
from tests.helpers import assert_rows_equal

pytestmark = pytest.mark.slow

STREAMED_TABLES = {
    "stream_monthly_weather": ["weather_weeks"],
    "stream_latest_reports": ["dose_reports"],
    "stream_drop_alerts": ["dose_reports"],
    "stream_exposed_reports": ["dose_reports", "cyclone_events"],
    "stream_score_monitor": ["score_log"],
}


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def run_with_a_stop(spark, tmp_path, monkeypatch):
    """Return a runner that fails a job right after its first upsert, then restarts it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    def run_job(job_name):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            JOBS[job_name](spark, str(tmp_path), f"{tmp_path}/out")
        return JOBS[job_name](spark, str(tmp_path), f"{tmp_path}/out")

    return run_job


def test_every_report_is_counted_or_quarantined(spark, sample_dir, tmp_path):
    latest_df = JOBS["stream_latest_reports"](spark, sample_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/unusable_reports")
    accepted_count = latest_df.groupBy().sum("versions").first()[0]
    assert accepted_count + rejected_df.count() == len(load(sample_dir, "dose_reports"))


def test_latest_valid_upload_replaces_previous_version(
    spark, tmp_path, run_with_a_stop
):
    def append_uploads(*uploads):
        rows = [
            dict(
                upload_id=n,
                kind="dose",
                file_name=name,
                uploaded_at=make_timestamp(day),
                content=content,
            )
            for n, name, day, content in uploads
        ]
        append_input_file(tmp_path, "workbook_uploads", pa.Table.from_pylist(rows))

    def make_workbook(num_rows):
        return build_workbook(
            [DOSE_HEADERS] + [["a", "b", 2020, "Jan", 1, 2]] * num_rows
        )

    append_uploads(
        (1, "shrinks", 1, make_workbook(3)),
        (2, "stays", 5, make_workbook(2)),
        (3, "empties", 1, make_workbook(2)),
    )
    append_uploads(
        (4, "empties", 3, make_workbook(0)), (5, "stays", 6, b"made-up damage")
    )
    JOBS["stream_workbook_intake"](
        spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1
    )
    append_uploads(
        (6, "shrinks", 1, make_workbook(1)),
        (7, "stays", 4, make_workbook(5)),
        (8, "empties", 2, make_workbook(4)),
    )
    actual = run_with_a_stop("stream_workbook_intake")

    expected = [("shrinks", 6, 2), ("stays", 2, 2), ("stays", 2, 3)]
    assert_rows_equal(
        actual, [(*key, "a", "b", 2020, "Jan", 1.0, 2.0) for key in expected]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine/arriving_workbooks")
    assert_rows_equal(rejected_df.select("upload_id", "reason"), [(5, "unreadable")])

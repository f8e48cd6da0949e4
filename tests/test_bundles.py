"""Tests for storing rows as bundled Arrow batches."""

import pytest

from panelspark.operators import bundles
from panelspark.operators.bundles import bundle


@pytest.mark.parametrize("rows_per_batch", [100, 10_000])
def test_bundles_are_size_bounded_and_contain_each_row_once(
    spark, settings, monkeypatch, rows_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)})
    monkeypatch.setattr(bundles, "BUNDLE_BYTES", 8_000)
    bundled = bundle(spark.range(0, 9_001, 1, 2), "numbers")
    row_counts = bundled.stored.toPandas().rows
    assert (
        bundled.count() == 9_001 and row_counts.max() <= 1_000 and len(row_counts) < 20
    )
    actual = bundled.mapInArrow(lambda batches: batches, "id long").toPandas()
    assert sorted(actual.id) == list(range(9_001))


def test_bundle_handles_empty_input(spark):
    bundled = bundle(spark.range(5).filter("id < 0"), "nothing")
    assert (
        bundled.count() == 0
        and bundled.mapInArrow(lambda batches: batches, "id long").isEmpty()
    )

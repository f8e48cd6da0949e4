"""Tests for Spark settings scoped to individual DataFrames."""

from pyspark import StorageLevel

from panelspark.session import with_settings
from tests.helpers import assert_rows_equal

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def test_settings_apply_to_dataframe_without_changing_parent_session(spark, settings):
    settings({"spark.sql.shuffle.partitions": "3", "fs.made.up.option": "kept"})
    scoped_df = with_settings(spark.range(4), {AQE_ENABLED_KEY: "false"})
    counts_df = scoped_df.groupBy(scoped_df.id % 2).count()
    assert_rows_equal(counts_df, [(0, 2), (1, 2)])
    assert counts_df.rdd.getNumPartitions() == 3
    assert scoped_df.sparkSession.conf.get("fs.made.up.option") == "kept"
    assert (
        spark.conf.get(AQE_ENABLED_KEY)
        == spark.active().conf.get(AQE_ENABLED_KEY)
        == "true"
    )
    assert not [
        view for view in spark.catalog.listTables("global_temp") if view.namespace
    ]


def test_child_session_is_reused_until_parent_settings_change(spark, settings):
    first_df, second_df = (
        with_settings(spark.range(n), {AQE_ENABLED_KEY: "false"}) for n in (1, 2)
    )
    assert first_df.sparkSession is second_df.sparkSession
    assert with_settings(first_df, {AQE_ENABLED_KEY: "false"}) is first_df
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    refreshed_session = with_settings(
        spark.range(1), {AQE_ENABLED_KEY: "false"}
    ).sparkSession
    assert refreshed_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_cached_input_stays_cached(spark):
    df = spark.range(7).persist(StorageLevel.MEMORY_ONLY)
    assert with_settings(df, {AQE_ENABLED_KEY: "false"}).count() == 7
    assert df.storageLevel.useMemory
    df.unpersist()

"""Spark session creation and configuration."""

import uuid
from collections.abc import Mapping
from functools import lru_cache
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams accept arbitrarily late data, so their state must be able to exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Avoid a shuffle when the join inputs are already partitioned by a subset of the join keys.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Fall back from whole-stage codegen when a generated method is too large to JIT-compile.
HUGE_METHOD_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_CHILD_SESSION_LOCK = Lock()
_PARENT_SESSIONS: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the recommended defaults."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("panelspark").config(map=config).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return an equivalent DataFrame whose queries run with the given SQL setting overrides.

    Overrides are applied in a child session, so the caller's session and other jobs are unaffected.
    """
    spark = df.sparkSession
    if all(spark.conf.get(key, None) == value for key, value in settings.items()):
        return df
    with _CHILD_SESSION_LOCK:
        child_session = _get_child_session(
            spark, frozenset({**spark.conf.getAll, **settings}.items())
        )
    view_name = f"panelspark_{uuid.uuid4().hex}"
    # Dropping a view uncaches any identical plan, so add a no-op filter to make this plan differ.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return child_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_parent_session(spark: SparkSession) -> SparkSession:
    """Return the session a child session originated from, or ``spark`` if it is not a child."""
    return _PARENT_SESSIONS.get(spark, spark)


def row_bounded_batch_settings(spark: SparkSession) -> dict[str, str]:
    """Return SQL settings that limit Arrow batches by row count only, for use with narrow rows.

    With any smaller byte limit, Spark recomputes the size of the whole batch after every row.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 0:
        return {}
    return {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


@lru_cache(maxsize=8)
def _get_child_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    """Return a child session, cached because executors recompile generated code per session."""
    child_session = spark.newSession()
    _PARENT_SESSIONS[child_session] = get_parent_session(spark)
    for key, value in settings.difference(child_session.conf.getAll.items()):
        child_session.conf.set(key, value)
    return child_session

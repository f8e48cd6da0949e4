"""A versioned Parquet table that supports upserts and deletes by key."""

import json
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from panelspark.functions.dates import month_index
from panelspark.sources import filesystem
from panelspark.sources.workspace import PARQUET_CODEC

# Maps each bucket to its data directories: a base snapshot followed by deltas in version order.
Layout = dict[str, list[str]]


class BucketSpec(NamedTuple):
    """Hash partitioning of rows into ``count`` buckets by the key ``columns``.

    With ``by_month``, each ``year`` and ``month`` in the key gets its own ``count`` buckets.
    """

    columns: Sequence[str] = ()
    count: int = 1
    by_month: bool = False

    def number(self) -> Column:
        """Return the bucket id of each row."""
        hash_bucket = pmod(xxhash64(lit(0), *self.columns), lit(self.count))
        return (
            month_index() * self.count + hash_bucket if self.by_month else hash_bucket
        )


class KeyedTable:
    """A merge-on-read table that stores each bucket as an immutable snapshot plus versioned deltas.

    An upsert writes only the changed rows and compacts only buckets with many deltas. It commits by
    writing a manifest that lists the version's directories, so an interrupted write leaves the
    previous version readable and rewriting a committed version is a no-op. Keys must not be null. A
    key may have multiple rows, which are replaced together. Concurrent writers are not supported.
    Unreferenced directories are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType,
        buckets: BucketSpec = BucketSpec(),
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema.toNullable()
        self.buckets = buckets
        self.compact_after = compact_after

    def read(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of the latest version earlier than ``before``.

        If ``near`` is given, prune the scan to the buckets that its rows map to.
        """
        _, layout = self._latest(before)
        if near is not None and layout:
            typed_cols = {
                c: near[c].cast(self.schema[c].dataType) for c in self.buckets.columns
            }
            bucket_ids_df = (
                near.withColumns(typed_cols).select(self.buckets.number()).distinct()
            )
            target_buckets = {
                str(bucket_id) for (bucket_id,) in bucket_ids_df.collect()
            }
            layout = {
                bucket: layout[bucket] for bucket in target_buckets & layout.keys()
            }
        return self._rows(layout)

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> bool:
        """Delete the keys in ``removed`` and upsert ``rows`` in a single atomic commit.

        ``version`` defaults to the next version. Returns False if it was already committed.
        """
        latest_version, layout = self._latest(math.inf)
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False
        if to_compact := {
            b: folders
            for b, folders in layout.items()
            if len(folders) > self.compact_after
        }:
            layout = {
                bucket: layout[bucket] for bucket in layout.keys() - to_compact.keys()
            }
            self._append(
                layout, self._rows(to_compact), None, latest_version, "snapshot"
            )
        self._append(layout, rows, removed, version, "changes")
        bucket_config = {
            "buckets": self.buckets.count,
            "by_month": self.buckets.by_month,
        }
        manifest = json.dumps(bucket_config | {"layout": layout})
        filesystem.create_text_atomically(
            self.spark, self._listing_path(version), manifest
        )
        return True

    def _latest(self, before: float) -> tuple[int, Layout]:
        names = filesystem.list_child_names(self.spark, f"{self.path}/versions")
        version = max(
            (int(n) for n in names if n.isdigit() and int(n) < before), default=-1
        )
        if version < 0:
            return version, {}
        manifest = json.loads(
            filesystem.read_text(self.spark, self._listing_path(version))
        )
        bucket_count = manifest["buckets"]
        by_month = manifest.get("by_month", False)
        if (bucket_count, by_month) != (self.buckets.count, self.buckets.by_month):
            raise ValueError(
                f"{self.path} was made with {bucket_count} buckets{' a month' * by_month}"
            )
        return version, manifest["layout"]

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}"

    def _append(
        self,
        layout: Layout,
        rows: DataFrame,
        removed: DataFrame | None,
        version: int,
        write_type: str,
    ) -> None:
        """Write one directory per non-empty bucket and add it to ``layout`` in place."""
        typed_cols = (col(field.name).cast(field.dataType) for field in self.schema)
        entries = rows.select(*typed_cols, lit(False).alias("_removed"))
        if removed is not None:
            tombstones = removed.select(*self.key, lit(True).alias("_removed"))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        metadata_cols = {
            "_version": lit(version).cast("long"),
            "_bucket": self.buckets.number(),
        }
        entries = entries.withColumns(metadata_cols)
        folder = f"{version:012d}-{write_type}"
        entries = (
            entries.hint("rebalance", "_bucket") if self.buckets.count > 1 else entries
        )
        writer = entries.write.mode("overwrite").partitionBy("_bucket")
        writer.parquet(f"{self.path}/{folder}", compression=PARQUET_CODEC)
        for name in filesystem.list_child_names(self.spark, f"{self.path}/{folder}"):
            if name.startswith("_bucket="):
                layout.setdefault(name.partition("=")[2], []).append(f"{folder}/{name}")

    def _rows(self, layout: Layout) -> DataFrame:
        if not layout:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols)
        rows = self._load(folders[0] for folders in layout.values()).filter(
            "NOT _removed"
        )
        if delta_folders := [
            folder for folders in layout.values() for folder in folders[1:]
        ]:
            deltas = self._load(delta_folders)
            latest_versions = deltas.groupBy(*self.key).agg(
                F.max("_version").alias("_version")
            )
            latest_rows = deltas.filter("NOT _removed").join(
                latest_versions, latest_versions.columns, "left_semi"
            )
            rows = rows.join(latest_versions, self.key, "left_anti").unionByName(
                latest_rows
            )
        return rows.select(*self.schema.names)

    def _load(self, folders: Iterable[str]) -> DataFrame:
        file_schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_version", "long")
        )
        return self.spark.read.schema(file_schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

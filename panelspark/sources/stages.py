"""Resumable pipeline runs that checkpoint the output of each stage."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelspark.sources import filesystem
from panelspark.sources.workspace import store_parquet

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_FINISHED"


def files_digest(df: DataFrame) -> str:
    """Hash a table's file paths for use as a run setting. Rewrites change it, as Spark's names are unique.

    A DataFrame without input files cannot be identified, so it gets a new digest on every call.
    """
    files = sorted(df.inputFiles()) or [uuid.uuid4().hex]
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def read_completed_stage(
    spark: SparkSession, output_dir: str, name: str
) -> DataFrame | None:
    """Read a stage's output from a previous run, or return None if the stage is incomplete."""
    path = f"{output_dir}/{name}"
    return (
        spark.read.parquet(path)
        if filesystem.exists(spark, f"{path}/{SUCCESS_MARKER}")
        else None
    )


class StagedRun:
    """A sequence of stages, each checkpointed as the Parquet table ``<output_dir>/<name>``.

    A stage is complete once its directory has a success marker. The marker is written last and
    records the upstream dependency: the run's ``settings`` for the first stage, otherwise the
    previous stage's build id. Partial output, changed settings or a rebuilt upstream stage
    therefore all trigger a rebuild.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Mapping[str, object]
    ):
        self.spark = spark
        self.output_dir = output_dir
        self._basis = json.dumps(settings, sort_keys=True, default=repr)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        invalidates_downstream: bool = True,
    ) -> DataFrame:
        """Return the stage's stored output, calling ``build`` only if it is incomplete or stale.

        If ``invalidates_downstream`` is False, rebuilding or skipping it does not affect later stages.
        """
        path = f"{self.output_dir}/{name}"
        marker = json.loads(
            filesystem.read_text(self.spark, f"{path}/{SUCCESS_MARKER}") or "{}"
        )
        if marker.get("basis") == self._basis:
            logger.info("stage %s is already finished", name)
        else:
            logger.info("running stage %s", name)
            schema = store_parquet(build(), path).schema.jsonValue()
            marker = {"basis": self._basis, "build": uuid.uuid4().hex, "schema": schema}
            filesystem.create_text_atomically(
                self.spark, f"{path}/{SUCCESS_MARKER}", json.dumps(marker)
            )
        if invalidates_downstream:
            self._basis = marker["build"]
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            path
        )

"""Bounded per-fit sampling of training rows, implemented as a grouped top-k on a seeded hash."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, shiftrightunsigned, xxhash64

from panelspark.ml.learner import FIT_ID, TrainingSet, cached, join_fit_parameters

# Default maximum number of labelled rows per fit for tree learners.
SAMPLED_ROWS = 4_000
# Limits the number of aggregation groups that each task holds.
_FITS_PER_TASK = 40


def sample_per_fit(training: TrainingSet, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest seeded hash per fit, ranked from 0 in ``_place``.

    The result is partitioned by fit. Rows whose hash is too high to be sampled are filtered out
    before the shuffle, so no task receives much more than the samples of its fits. The threshold
    has a safety margin of eight standard deviations.
    """
    fits = training.fits
    parallelism = training.rows.sparkSession.sparkContext.defaultParallelism
    expected_rows = size + 8 * math.sqrt(size) + 40
    thresholds = [min(int(expected_rows / fit.rows * 2**63), 2**63 - 1) for fit in fits]
    num_partitions = min(
        len(fits), parallelism * math.ceil(len(fits) / parallelism / _FITS_PER_TASK)
    )
    return (
        join_fit_parameters(
            training.rows, _seed=[fit.seed for fit in fits], _limit=thresholds
        )
        .withColumn("_draw", shiftrightunsigned(xxhash64("_ticket", "_seed"), 1))
        .filter("_draw <= _limit")
        .repartitionById(num_partitions, col(FIT_ID))
        .withColumn(
            "_place", row_number().over(Window.partitionBy(FIT_ID).orderBy("_draw")) - 1
        )
        .filter(col("_place") < size)
        .drop("_seed", "_limit", "_draw")
    )


@contextmanager
def cached_sample(training: TrainingSet, size: int) -> Iterator[DataFrame]:
    """Yield a cached ``sample_per_fit`` with the ``FIT_ID``, ``_place``, ``_label`` and input columns.

    A sample is a prefix of any larger one, so one cache serves all sizes up to ``SAMPLED_ROWS``.
    """
    cached_size = max(size, SAMPLED_ROWS)

    def build_sample() -> AbstractContextManager[DataFrame]:
        sample_df = sample_per_fit(training, cached_size)
        return cached(sample_df.select(FIT_ID, "_place", "_label", *training.inputs))

    with training.shared.use(("sample", cached_size), build_sample) as sample_df:
        yield sample_df.filter(col("_place") < size)

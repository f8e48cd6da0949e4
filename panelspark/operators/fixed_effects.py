"""Two-way (entity and period) fixed effects regression on an unbalanced panel."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list

# Residual variation below this fraction of the original is treated as rounding error.
_RANK_TOLERANCE = 1e-10


def fit_two_way_fixed_effects(
    panel: DataFrame,
    entity: str,
    period: Column,
    periods: int,
    regressors: Sequence[str],
    outcome: str,
) -> list[float] | None:
    """Return the regressors' least-squares coefficients, or None if any is not identified.

    ``panel`` must have at most one row per entity and ``period``, which runs from 0 to
    ``periods`` - 1. Entity effects, of which there may be billions, are absorbed by demeaning
    within each entity. This leaves a small system in the period effects and the coefficients. Spark
    sums its cross products in one pass, and it is solved directly rather than iteratively.
    """
    cross_products = _centred_cross_products(
        panel, entity, period, periods, [*regressors, outcome]
    )
    dummy_block = cross_products[:periods, :periods]
    cross_block = cross_products[:periods, periods:]
    within_block = cross_products[periods:, periods:]
    schur_complement = (
        within_block
        - cross_block.T
        @ np.linalg.pinv(dummy_block, rcond=1e-12, hermitian=True)
        @ cross_block
    )
    scale = np.sqrt(np.maximum(np.diag(within_block)[:-1], _RANK_TOLERANCE))
    if (
        np.linalg.eigvalsh(schur_complement[:-1, :-1] / np.outer(scale, scale)).min()
        < _RANK_TOLERANCE
    ):
        return None
    return np.linalg.solve(
        schur_complement[:-1, :-1], schur_complement[:-1, -1]
    ).tolist()


def _centred_cross_products(
    panel: DataFrame, entity: str, period: Column, periods: int, columns: Sequence[str]
) -> np.ndarray:
    """Compute Z'Z, where Z holds the period dummies and ``columns``, demeaned by entity."""
    width = periods + len(columns)

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cross_products = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                histories = batch["history"].slice(start, 256)
                lengths = histories.value_lengths().to_numpy()
                rows = (
                    histories.flatten()
                    .flatten()
                    .to_numpy()
                    .reshape(-1, len(columns) + 1)
                )
                design = np.hstack(
                    [np.eye(periods)[rows[:, 0].astype(int)], rows[:, 1:]]
                )
                means = (
                    np.add.reduceat(design, np.cumsum(lengths) - lengths)
                    / lengths[:, None]
                )
                demeaned = design - np.repeat(means, lengths, axis=0)
                cross_products += demeaned.T @ demeaned
        yield pa.record_batch(
            {"place": np.arange(width * width), "product": cross_products.ravel()}
        )

    row = array(period.cast("double"), *(col(name).cast("double") for name in columns))
    histories = (
        panel.groupBy(entity).agg(collect_list(row).alias("history")).select("history")
    )
    partial_sums = histories.mapInArrow(
        sum_cross_products, "place bigint, product double"
    )
    totals = np.zeros(width * width)
    for index, total in partial_sums.groupBy("place").sum("product").collect():
        totals[index] = total
    return totals.reshape(width, width)

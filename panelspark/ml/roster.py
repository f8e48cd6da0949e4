"""Assignment of training rows to fits, applied to batches within tasks so rows are stored only once.

For each plan, a row has a *role* encoded as ``2 * cell + label``. A *cell* is a combination of part
and inner fold, so all rows in a cell train the same fits.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelspark.ml.learner import BLOCK_ROWS, FIT_ID, TrainingBlock
from panelspark.operators.batches import group_indices_by_value

_SCORE = "_score"


@dataclass(frozen=True, eq=False)
class FitAssignments:
    """Maps each fit to the input columns and cells that it trains on.

    ``inputs`` names the input columns. For each plan, ``roles`` names its role column and ``masks``
    selects its inputs. For each fit, ``plans`` holds its plan index, and ``teaching`` and
    ``left_out`` mark its training and held-out cells. A stack is ``per_stack`` consecutive fits.
    """

    inputs: list[str]
    roles: list[str]
    masks: np.ndarray
    plans: np.ndarray
    teaching: np.ndarray
    left_out: np.ndarray
    per_stack: int

    @property
    def refits(self) -> range:
        """The index of each stack's last fit, which trains on all of the stack's rows."""
        return range(self.per_stack - 1, len(self.plans), self.per_stack)

    def base_blocks(
        self, batch: pa.RecordBatch, active: np.ndarray
    ) -> Iterator[TrainingBlock]:
        """Yield blocks of each cell's rows, with the active fits that train on them."""
        for fits, cells, x, labels in self._by_plan(batch, np.flatnonzero(active)):
            for cell, indices in group_indices_by_value(cells, BLOCK_ROWS):
                if len(cell_fits := fits[self.teaching[fits, cell]]):
                    yield TrainingBlock(
                        cell_fits, x.take(indices, axis=1), labels[indices]
                    )

    def with_left_out_scores(
        self,
        batch: pa.RecordBatch,
        score_fn: Callable[[int, np.ndarray], Sequence[np.ndarray]],
        num_learners: int,
    ) -> pa.RecordBatch:
        """Prepend one column of out-of-fold scores for each stack and learner."""
        scores = np.zeros((len(self.refits), num_learners, len(batch)))
        inner_fits = np.flatnonzero(self.left_out.any(axis=1))
        for fits, cells, x, _ in self._by_plan(batch, inner_fits):
            for fit in fits:
                for indices in _iter_block_indices(self.left_out[fit].take(cells)):
                    with np.errstate(all="ignore"):
                        block_scores = score_fn(fit, x.take(indices, axis=1))
                    for column, values in zip(
                        scores[fit // self.per_stack], block_scores
                    ):
                        column[indices] = values
        names = [f"{_SCORE}{i}" for i in range(len(self.refits) * num_learners)]
        columns = [*scores.reshape(len(names), len(batch)), *batch.columns]
        return pa.record_batch(columns, [*names, *batch.column_names])

    def meta_blocks(
        self, batch: pa.RecordBatch, active: np.ndarray
    ) -> Iterator[TrainingBlock]:
        """Yield blocks of each active stack's rows, with out-of-fold scores before the inputs."""
        return (block for _, block in self._by_stack(batch, active))

    def meta_rows(
        self, batch: pa.RecordBatch, inputs: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``meta_blocks`` of all stacks as record batches of training rows."""
        for indices, (stack, x, labels) in self._by_stack(
            batch, np.ones(len(self.refits), bool)
        ):
            fit_ids = stack.astype(np.int32).repeat(len(indices))
            key_hashes = batch["_ticket"].take(indices)
            yield pa.record_batch(
                [fit_ids, labels, key_hashes, *x],
                [FIT_ID, "_label", "_ticket", *inputs],
            )

    def _by_stack(
        self, batch: pa.RecordBatch, active: np.ndarray
    ) -> Iterator[tuple[np.ndarray, TrainingBlock]]:
        scores = [
            batch[name].to_numpy()
            for name in batch.column_names
            if name.startswith(_SCORE)
        ]
        num_learners = len(scores) // len(self.refits)
        for fits, cells, x, labels in self._by_plan(
            batch, np.array(self.refits)[active]
        ):
            for fit, stack in zip(fits, fits // self.per_stack):
                columns = [
                    *scores[stack * num_learners : (stack + 1) * num_learners],
                    *x,
                ]
                for indices in _iter_block_indices(self.teaching[fit].take(cells)):
                    block_x = np.empty((len(columns), len(indices)))
                    for column, values in zip(columns, block_x):
                        column.take(indices, out=values, mode="clip")
                    yield indices, TrainingBlock(
                        np.array([stack]), block_x, labels[indices]
                    )

    def _by_plan(
        self, batch: pa.RecordBatch, fits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Group ``fits`` by plan and yield each group with the rows' cells, masked inputs and labels."""
        x = np.array([batch[name].to_numpy() for name in self.inputs])
        for plan, indices in group_indices_by_value(self.plans[fits]):
            roles = batch[self.roles[plan]].to_numpy()
            masked_x = x if self.masks[plan].all() else x * self.masks[plan, :, None]
            yield fits[indices], roles >> 1, masked_x, roles & 1


def _iter_block_indices(mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices selected by ``mask`` in blocks of at most ``BLOCK_ROWS``."""
    indices = np.flatnonzero(mask)
    return (
        indices[start : start + BLOCK_ROWS]
        for start in range(0, len(indices), BLOCK_ROWS)
    )

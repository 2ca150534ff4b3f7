"""Executor-side code for batches of scalar feature columns: scale network inputs or compute a Gram matrix.

This module is serialized to executors with the task, as is ``network_tasks``, its only import from the library.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from fareloom.ml.network_tasks import Inputs, SparseRows, unpack

# A uniform random value per row, used for the holdout split.
RANDOM_DRAW_COLUMN = "_chance"


@dataclass(frozen=True)
class FeatureLayout:
    """The layout and scaling of a feature vector: one slot per numeric feature, then one per category level.

    Attributes:
        columns: Numeric column names followed by categorical column names.
        levels: Number of one-hot slots per categorical feature. An index equal to this number marks an unseen value.
        shift: Offset subtracted from each numeric feature.
        scale: Multiplier applied to each slot after shifting.
    """

    columns: list[str]
    levels: list[int]
    shift: list[float]
    scale: list[float]

    @property
    def starts(self) -> list[int]:
        """The index of the first slot of each categorical feature."""
        return np.cumsum([len(self.shift), *self.levels])[:-1].tolist()

    def inputs(self, columns: Sequence[pa.Array], dtype: type) -> Inputs:
        """Build the scaled feature matrix, which is sparse if there are one-hot features."""
        table = np.array([column.to_numpy() for column in columns]).T
        n_numeric = len(self.shift)
        numeric_values = (
            (table[:, :n_numeric] - self.shift) * self.scale[:n_numeric]
        ).astype(dtype, order="C")
        if not self.levels:
            return numeric_values
        is_seen = table[:, n_numeric:] < self.levels
        one_hot_slots = table[:, n_numeric:].astype(int) * is_seen + self.starts
        slots = np.hstack(
            [np.broadcast_to(np.arange(n_numeric), numeric_values.shape), one_hot_slots]
        )
        values = np.hstack(
            [numeric_values, np.take(self.scale, one_hot_slots) * is_seen], dtype=dtype
        )
        return SparseRows(slots, values, len(self.scale))


@dataclass(frozen=True)
class PackedExampleReader:
    """Converts an Arrow batch into training examples for a network."""

    slots: FeatureLayout
    label: str
    centre: float
    spread: float
    holdout_share: float

    def read(self, batch: pa.RecordBatch) -> tuple[Inputs, np.ndarray, np.ndarray]:
        """Return the scaled inputs, standardized labels and holdout mask."""
        inputs = self.slots.inputs(batch.select(self.slots.columns).columns, np.float32)
        labels = (batch[self.label].to_numpy() - self.centre) / self.spread
        return (
            inputs,
            labels.astype(np.float32),
            batch[RANDOM_DRAW_COLUMN].to_numpy() < self.holdout_share,
        )


@dataclass(frozen=True)
class GramMatrixPass:
    """One pass that computes the Gram matrix of the unscaled feature slots, labels and a constant 1, in that order.

    ``pivots`` holds the offsets to subtract from the numeric features, followed by those for the labels.
    """

    slots: FeatureLayout
    labels: list[str]
    pivots: list[float]

    @property
    def size(self) -> int:
        """The dimension of the Gram matrix."""
        return len(self.slots.scale) + len(self.labels) + 1

    def run(self, packed_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Process packed batches one at a time. The per-row cost does not depend on categorical cardinality."""
        n_numeric, size = len(self.slots.shift), self.size
        names = [*self.slots.columns[:n_numeric], *self.labels]
        idx = np.r_[:n_numeric, len(self.slots.scale) : size]
        # An extra last row and column collect unseen levels and are dropped from the result.
        gram = np.zeros((size + 1, size + 1))
        for batch in unpack(packed_batches):
            centred = (
                batch[name].to_numpy() - offset
                for name, offset in zip(names, self.pivots)
            )
            dense = np.array([*centred, np.ones(len(batch))])
            gram[np.ix_(idx, idx)] += dense @ dense.T
            codes = (
                batch[name].to_numpy().astype(int)
                for name in self.slots.columns[n_numeric:]
            )
            one_hot = [
                np.where(x < n, x + i, size)
                for x, n, i in zip(codes, self.slots.levels, self.slots.starts)
            ]
            for slots in one_hot:
                level_sums = np.array(
                    [np.bincount(slots, values, size + 1) for values in dense]
                )
                gram[idx] += level_sums
                gram[:, idx] += level_sums.T
            for row_idx, col_idx in product(one_hot, one_hot):
                np.add.at(gram.reshape(-1), row_idx * (size + 1) + col_idx, 1.0)
        yield pa.record_batch({"sums": [gram[:-1, :-1].tobytes()]})

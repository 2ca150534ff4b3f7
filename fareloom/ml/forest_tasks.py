"""Executor-side random forest tasks: feature binning, histogram aggregation and split selection.

Each histogram entry is a complex number holding the row count (real part) and the label sum (imaginary part), so
one addition updates both. This module is serialized with the task, so it imports nothing else from the library.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BATCHES_PER_BLOCK = 4
NODES_PER_RECORD = 16

# Relative tolerance for comparing means or gains. Smaller differences are rounding error from summation order.
ROUNDING_TOLERANCE = 1e-9

# Lookup table that maps a random 16-bit integer to a Poisson(1) bootstrap weight.
DRAWS = np.cumsum(
    [2**16 / math.e / math.factorial(k) for k in range(12)]
).searchsorted(np.arange(2**16) + 0.5)


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Return the values at indices known to be in bounds. NumPy is twice as fast in a mode that cannot raise."""
    return values.take(indices, axis, mode="wrap")


@dataclass(frozen=True)
class Binning:
    """The number of bins and thresholds per feature. Categorical features have one bin per level and no thresholds."""

    sizes: Sequence[int]
    thresholds: Sequence[Sequence[float] | None]

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(max(self.sizes))

    def codes(self, columns: Iterable[pa.Array]) -> np.ndarray:
        """Return the bin index of every value as an array of shape (features, rows)."""
        pairs = zip(self.thresholds, (column.to_numpy() for column in columns))
        return np.array(
            [x if cuts is None else np.searchsorted(cuts, x) for cuts, x in pairs],
            self.dtype,
        )

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bin and serialize batches into blocks. Columns must be ordered as row number, features, labels."""
        for group in batched(batches, BATCHES_PER_BLOCK):
            row_numbers, *columns = pa.Table.from_batches(group).columns
            labels = np.array(
                [column.to_numpy() for column in columns[len(self.sizes) :]]
            )
            block = {
                "codes": [self.codes(columns).tobytes()],
                "labels": [labels.tobytes()],
            }
            yield pa.record_batch({"first_row": [row_numbers[0].as_py()], **block})

    def unpack(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Deserialize each block into its row numbers, bin indices and labels."""
        for batch in batches:
            for first_row, codes, labels in zip(*batch.columns):
                codes = np.frombuffer(codes.as_buffer(), self.dtype).reshape(
                    len(self.sizes), -1
                )
                n_rows = codes.shape[1]
                yield first_row.as_py() + np.arange(n_rows), codes, np.frombuffer(
                    labels.as_py()
                ).reshape(-1, n_rows)


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node. A leaf is its own ``child``.

    A row is routed to ``child + 1`` if its bin for ``feature`` is in ``[first, last]``, otherwise to ``child``.
    """

    child: np.ndarray
    feature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    depth: np.ndarray
    mean: np.ndarray

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        row_indices = np.arange(codes.shape[1])
        nodes = np.zeros_like(row_indices)
        offsets = self.feature * len(row_indices)
        first = self.first.astype(codes.dtype)
        last = self.last.astype(codes.dtype)
        for _ in range(self.depth.max()):
            bins = _take_unchecked(codes, _take_unchecked(offsets, nodes) + row_indices)
            nodes = _take_unchecked(self.child, nodes) + (
                (bins >= _take_unchecked(first, nodes))
                & (bins <= _take_unchecked(last, nodes))
            )
        return nodes


def predict(trees: Sequence[Tree], codes: np.ndarray) -> np.ndarray:
    """Return the mean prediction across trees for each row."""
    return sum(tree.mean.take(tree.leaves(codes)) for tree in trees) / len(trees)


class Fold(NamedTuple):
    """One of ``count`` cross-validation folds, with rows assigned round-robin."""

    number: int
    count: int

    def holds(self, rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the row numbers that belong to this fold."""
        return rows % self.count == self.number


class BootstrapSample(NamedTuple):
    """A bootstrap sample that excludes the held-out fold and is deterministic across passes."""

    seed: int
    number: int
    held_out: Fold | None

    def draws(self, rows: np.ndarray) -> np.ndarray:
        """Return the bootstrap weight of each row in a block."""
        rng = np.random.default_rng([self.seed % 2**64, self.number, rows[0]])
        weights = _take_unchecked(
            DRAWS, rng.integers(2**16, size=len(rows), dtype=np.uint16)
        )
        return (
            weights if self.held_out is None else weights * ~self.held_out.holds(rows)
        )


@dataclass(frozen=True)
class Frontier:
    """A batch of leaves to evaluate for splitting, with their tree's training configuration."""

    tree: Tree
    nodes: list[int]
    bag: BootstrapSample
    label: int
    features: list[int]
    min_leaf: int


@dataclass(frozen=True)
class SplitPass:
    """A single pass over the data that finds the best split for every frontier node."""

    binning: Binning
    frontiers: list[Frontier]

    def tally(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate blocks into partial histograms by node, feature and bin."""
        histograms = [
            np.zeros((len(f.nodes) + 1, self._edges(f)[-1]), complex)
            for f in self.frontiers
        ]
        for rows, codes, labels in self.binning.unpack(batches):
            for bag, group in groupby(
                zip(self.frontiers, histograms), lambda pair: pair[0].bag
            ):
                weights = bag.draws(rows)
                in_bag = np.flatnonzero(weights > 0)
                bag_codes = _take_unchecked(codes, in_bag, 1)
                row_stats = weights[in_bag] * (
                    1 + 1j * _take_unchecked(labels, in_bag, 1)
                )
                for frontier, histogram in group:
                    self._add(frontier, histogram, bag_codes, row_stats[frontier.label])
        for frontier_idx, histogram in enumerate(histograms):
            starts = list(range(0, len(histogram) - 1, NODES_PER_RECORD))
            chunks = [
                histogram[:-1][start : start + NODES_PER_RECORD].tobytes()
                for start in starts
            ]
            yield pa.record_batch(
                {
                    "frontier": [frontier_idx] * len(starts),
                    "start": starts,
                    "sums": chunks,
                }
            )

    def choose(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge partial histograms and yield each node's best split. The gain is 0 if there is no valid split."""
        histograms = {}
        for batch in batches:
            for frontier_idx, start, histogram in zip(*batch.columns):
                key = frontier_idx.as_py(), start.as_py()
                histograms[key] = histograms.get(key, 0) + np.frombuffer(
                    histogram.as_py(), complex
                )
        for (frontier_idx, start), histogram in histograms.items():
            frontier = self.frontiers[frontier_idx]
            nodes = frontier.nodes[start : start + NODES_PER_RECORD]
            splits = self._best_splits(frontier, histogram.reshape(len(nodes), -1))
            yield pa.record_batch(
                {"frontier": [frontier_idx] * len(nodes), "node": nodes, **splits}
            )

    def _edges(self, frontier: Frontier) -> np.ndarray:
        return np.cumsum(
            [0, *(self.binning.sizes[feature] for feature in frontier.features)]
        )

    def _add(
        self,
        frontier: Frontier,
        table: np.ndarray,
        codes: np.ndarray,
        row_stats: np.ndarray,
    ) -> None:
        # Leaves outside the frontier map to the histogram's extra last row, which is discarded.
        node_to_row = np.full(len(frontier.tree.child), len(frontier.nodes))
        node_to_row[frontier.nodes] = range(len(frontier.nodes))
        row_offsets = _take_unchecked(
            node_to_row * table.shape[1], frontier.tree.leaves(codes)
        )
        for feature, feature_offset in zip(frontier.features, self._edges(frontier)):
            np.add.at(
                table.reshape(-1)[feature_offset:],
                row_offsets + codes[feature],
                row_stats,
            )

    def _best_splits(
        self, frontier: Frontier, table: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the highest-gain split for each node, choosing the first on ties.

        A split separates the upper bins of a numeric feature, or one level of a categorical feature, from the rest.
        """
        offsets = self._edges(frontier)
        is_categorical = np.array(
            [self.binning.thresholds[feature] is None for feature in frontier.features]
        )
        hists = np.split(table, offsets[1:-1], axis=1)
        total = hists[0].sum(axis=1, keepdims=True)
        inside = np.hstack(
            [
                x if is_cat else x[:, ::-1].cumsum(axis=1)[:, ::-1]
                for x, is_cat in zip(hists, is_categorical)
            ]
        )
        outside = total - inside
        mean, mean_in, mean_out = (
            stats.imag / np.maximum(stats.real, 1) for stats in (total, inside, outside)
        )

        meets_min_leaf = np.minimum(inside.real, outside.real) >= frontier.min_leaf
        gains = (
            inside.real
            * outside.real
            / np.maximum(total.real, 1)
            * (mean_in - mean_out) ** 2
        )
        gains[
            ~meets_min_leaf
            | (np.abs(mean_in - mean_out) <= ROUNDING_TOLERANCE * np.abs(mean))
        ] = 0
        best_bin = (
            gains >= gains.max(axis=1, keepdims=True) * (1 - ROUNDING_TOLERANCE)
        ).argmax(axis=1)
        feature_idx = offsets.searchsorted(best_bin, side="right") - 1
        best_idx = (np.arange(len(table)), best_bin)
        return {
            "feature": np.take(frontier.features, feature_idx),
            "first": best_bin - offsets[feature_idx],
            "last": np.where(
                is_categorical[feature_idx], best_bin, offsets[feature_idx + 1] - 1
            )
            - offsets[feature_idx],
            "gain": gains[best_idx],
            "mean": mean[:, 0],
            "mean_outside": mean_out[best_idx],
            "mean_inside": mean_in[best_idx],
        }


@dataclass(frozen=True)
class ValidationPass:
    """A single pass over the data that evaluates forests, each given as (trees, label index, held-out fold)."""

    binning: Binning
    forests: list[tuple[list[Tree], int, Fold]]

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each forest's held-out row count and sum of squared errors over the given blocks."""
        sums = np.zeros((2, len(self.forests)))
        for rows, codes, labels in self.binning.unpack(batches):
            for forest_idx, (trees, label_idx, fold) in enumerate(self.forests):
                holdout_indices = np.flatnonzero(fold.holds(rows))
                errors = predict(trees, codes.take(holdout_indices, 1)) - labels[
                    label_idx
                ].take(holdout_indices)
                sums[:, forest_idx] += len(holdout_indices), np.square(errors).sum()
        yield pa.record_batch(
            {
                "forest": np.arange(len(self.forests)),
                "rows": sums[0],
                "squared": sums[1],
            }
        )

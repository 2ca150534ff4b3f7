"""Random forest regression for datasets too large for Spark ML's implementation.

Spark ML caches several JVM objects per row for each forest, with an integer for every one-hot feature. This module
bins the rows once into materialized blocks of about one byte per feature, shared by any number of forests. Each
pass grows all trees by one level: tasks build histograms by node and bin, the histograms are shuffled by node,
and only the best splits are collected to the driver (Panda et al., 2009, "PLANET"). The algorithm matches
Spark ML's: a Poisson bootstrap of all rows, quantile thresholds, and splits that minimize squared error.
"""

import math
from collections import deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, sqrt

from fareloom.ml import forest_tasks
from fareloom.ml.base import JsonStateModel
from fareloom.ml.forest_tasks import (
    BootstrapSample,
    Binning,
    Fold,
    Frontier,
    SplitPass,
    Tree,
    ValidationPass,
    predict,
)
from fareloom.ml.network_tasks import unpack
from fareloom.ml.packed import ROW_NUMBER
from fareloom.ml.settings import Forest
from fareloom.sources.storage import materialize

cloudpickle.register_pickle_by_value(forest_tasks)

# Approximate sample size for the quantile thresholds (Spark ML uses 10,000). Trees still train on all rows.
THRESHOLD_ROWS = 50_000

# Histogram entries (16 bytes each) that a task holds per pass. Remaining nodes are deferred to the next pass.
SUMS_PER_PASS = 4_000_000

# Approximate row limit per task. Every task shuffles a full set of histograms, so prefer a few large tasks.
ROWS_PER_TASK = 8_000_000

_SPLIT_SCHEMA = (
    "frontier long, node long, feature long, first long, last long, "
    "gain double, mean double, mean_outside double, mean_inside double"
)


@dataclass(frozen=True)
class ForestSpec:
    """A forest's hyperparameters, label and prediction columns, excluded features and held-out fold."""

    settings: Forest
    label: str
    prediction: str
    without: Collection[str] = ()
    held_out: Fold | None = None


class ForestModel(JsonStateModel):
    """A fitted random forest that adds a prediction column."""

    @property
    def trees(self) -> list[Tree]:
        """The forest's trees."""
        return [Tree(*map(np.array, tree)) for tree in self.learned["trees"]]

    @property
    def importances(self) -> dict[str, float]:
        """Feature importances as normalized error reduction, with all trees weighted equally."""
        return self.learned["importances"]

    def _transform(self, rows: DataFrame) -> DataFrame:
        binning = Binning(**self.learned["binning"])
        trees = self.trees

        @arrow_udf("double")
        def predict_udf(*columns: pa.Array) -> pa.Array:
            return pa.array(predict(trees, binning.codes(columns)))

        input_cols = (col(name).cast("double") for name in self.learned["columns"])
        return rows.withColumn(self.learned["prediction"], predict_udf(*input_cols))


class _GrowingTree:
    """A partially built tree and its queue of nodes pending a split."""

    def __init__(
        self,
        settings: Forest,
        bag: BootstrapSample,
        label: int,
        features: list[int],
        binning: Binning,
    ) -> None:
        self.settings = settings
        self.bag = bag
        self.label = label
        self.features = features
        self.sums_per_node = sum(binning.sizes[feature] for feature in features)
        self.gains = np.zeros(len(binning.sizes))
        self.nodes = [self._leaf(0, 0, 0.0)]
        self.waiting = deque([0])

    def tree(self) -> Tree:
        return Tree(*map(np.array, zip(*self.nodes)))

    def take(self, max_nodes: int) -> Frontier:
        nodes = [
            self.waiting.popleft() for _ in range(min(max_nodes, len(self.waiting)))
        ]
        return Frontier(
            self.tree(),
            nodes,
            self.bag,
            self.label,
            self.features,
            self.settings.smallest_leaf,
        )

    def apply(self, split: Row) -> None:
        *_, depth, _ = self.nodes[split.node]
        if not split.gain or depth == self.settings.max_depth:
            self.nodes[split.node] = self._leaf(split.node, depth, split.mean)
            return
        self.gains[split.feature] += split.gain
        self.nodes[split.node] = (
            len(self.nodes),
            split.feature,
            split.first,
            split.last,
            depth,
            split.mean,
        )
        for mean in (split.mean_outside, split.mean_inside):
            if depth + 1 < self.settings.max_depth:
                self.waiting.append(len(self.nodes))
            self.nodes.append(self._leaf(len(self.nodes), depth + 1, mean))

    @staticmethod
    def _leaf(node: int, depth: int, mean: float) -> tuple:
        """Create a leaf node. Its bin range [1, 0] is empty, so every row is routed back to the node itself."""
        return node, 0, 1, 0, depth, mean


def _compute_bin_thresholds(sample: np.ndarray, max_bins: int) -> list[float]:
    """Return all midpoints between adjacent distinct values, or those giving roughly equal-frequency bins."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints.tolist()
    # A very frequent value spans several quantiles, so shift the duplicate thresholds to the following values.
    ranks = np.arange(1, max_bins)
    nearest = (counts.cumsum()[:-1] + counts[1:] / 2).searchsorted(
        ranks * len(sample) / max_bins, side="right"
    )
    indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[np.unique(np.minimum(indices, len(midpoints) - 1))].tolist()


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data in materialized blocks. ``columns`` maps each feature to its source column."""

    blocks: DataFrame
    binning: Binning
    columns: Mapping[str, str]
    labels: Sequence[str]

    def grow(self, specs: Sequence[ForestSpec], seed: int) -> list[ForestModel]:
        """Train multiple forests in shared passes, with the same results as training each separately."""
        forests = [self._plant(spec, seed) for spec in specs]
        trees = [tree for forest in forests for tree in forest]
        trees.sort(key=lambda tree: (tree.bag.number, tree.bag.held_out or ()))
        while trees := [tree for tree in trees if tree.waiting]:
            self._split(trees)
        return [self._model(spec, forest) for spec, forest in zip(specs, forests)]

    def held_out_rmse(self, specs: Sequence[ForestSpec], seed: int) -> list[float]:
        """Train the forests, then compute each one's RMSE on its held-out fold in a single extra pass."""
        fitted = zip(specs, self.grow(specs, seed))
        forests = [
            (model.trees, self.labels.index(spec.label), spec.held_out)
            for spec, model in fitted
        ]
        task = ValidationPass(self.binning, forests)
        partial_sums_df = self.blocks.mapInArrow(
            task.run, "forest long, rows double, squared double"
        )
        rmse_df = partial_sums_df.groupBy("forest").agg(
            sqrt(F.sum("squared") / F.sum("rows"))
        )
        return [rmse for _, rmse in sorted(rmse_df.collect())]

    def _plant(self, spec: ForestSpec, seed: int) -> list[_GrowingTree]:
        features = [
            idx for idx, name in enumerate(self.columns) if name not in spec.without
        ]
        bags = (
            BootstrapSample(seed, tree_idx, spec.held_out)
            for tree_idx in range(spec.settings.n_trees)
        )
        return [
            _GrowingTree(
                spec.settings,
                bag,
                self.labels.index(spec.label),
                features,
                self.binning,
            )
            for bag in bags
        ]

    def _split(self, trees: Sequence[_GrowingTree]) -> None:
        frontiers, remaining_capacity = [], SUMS_PER_PASS
        for tree in trees:
            if remaining_capacity > 0:
                frontiers.append(
                    tree.take(math.ceil(remaining_capacity / tree.sums_per_node))
                )
                remaining_capacity -= len(frontiers[-1].nodes) * tree.sums_per_node
        task = SplitPass(self.binning, frontiers)
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        hist_df = self.blocks.mapInArrow(
            task.tally, "frontier long, start long, sums binary"
        )
        for split in sorted(
            hist_df.repartition(cores, "frontier", "start")
            .mapInArrow(task.choose, _SPLIT_SCHEMA)
            .collect()
        ):
            trees[split.frontier].apply(split)

    def _model(self, spec: ForestSpec, trees: Sequence[_GrowingTree]) -> ForestModel:
        importances = sum(tree.gains / (tree.gains.sum() or 1) for tree in trees)
        return ForestModel(
            {
                "columns": list(self.columns.values()),
                "prediction": spec.prediction,
                "settings": asdict(spec.settings),
                "binning": asdict(self.binning),
                "trees": [[array.tolist() for array in tree.tree()] for tree in trees],
                "importances": dict(
                    zip(self.columns, (importances / (importances.sum() or 1)).tolist())
                ),
            }
        )


def bin_rows(
    rows: DataFrame,
    batches: DataFrame,
    size: int,
    columns: Mapping[str, str],
    labels: Sequence[str],
    max_bins: int,
    seed: int,
) -> BinnedRows:
    """Bin the packed ``batches`` (``size`` rows in total) and materialize them as blocks.

    Splits on a nominal column are equivalent to splits on its one-hot encoding.
    """
    input_cols = list(columns.values())
    sample = (
        rows.select(*input_cols).sample(min(1.0, THRESHOLD_ROWS / size), seed).toArrow()
    )
    cardinalities = [
        rows.schema[name].metadata.get("ml_attr", {}).get("num_vals")
        for name in input_cols
    ]
    thresholds = [
        None if n else _compute_bin_thresholds(x.to_numpy(), max_bins)
        for n, x in zip(cardinalities, sample.columns)
    ]
    binning = Binning(
        [n or len(cuts) + 1 for n, cuts in zip(cardinalities, thresholds)], thresholds
    )

    def to_blocks(packed_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return binning.pack(
            batch.select([ROW_NUMBER, *input_cols, *labels])
            for batch in unpack(packed_batches)
        )

    blocks_df = materialize(
        batches.mapInArrow(to_blocks, "first_row long, codes binary, labels binary"),
        "bins",
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return BinnedRows(
        blocks_df.coalesce(cores * math.ceil(size / cores / ROWS_PER_TASK)),
        binning,
        columns,
        labels,
    )

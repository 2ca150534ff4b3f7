"""Distributed neural network regression. Spark ML only provides a neural network classifier.

Training rows are randomly partitioned into shards. In each epoch, every task trains the shared weights on its
shard, and the results are averaged, weighted by row count (McMahan et al., 2017, "Communication-Efficient
Learning of Deep Networks from Decentralized Data"). Rows are shuffled once; after that only weights are
transferred, and they are combined by tree aggregation. A failed task is retried from the epoch's initial weights.
"""

import base64
import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    rand,
    stddev_pop,
    struct,
    unwrap_udt,
    var_pop,
    when,
)

from fareloom.ml import network_tasks
from fareloom.ml.base import JsonStateModel, TooFewRowsError
from fareloom.ml.network_tasks import (
    METRIC_FIELDS,
    OptimizerConfig,
    ExampleReader,
    Inputs,
    Layers,
    ShardPass,
    add_results,
    vectors_to_matrix,
    pack,
    read_vectors,
)
from fareloom.ml.settings import Network
from fareloom.operators.sampling import shuffle_rows
from fareloom.session import cached, create_local_df
from fareloom.sources.storage import Folder

log = logging.getLogger(__name__)
cloudpickle.register_pickle_by_value(network_tasks)

# Maximum number of partial results that one task merges during tree aggregation.
FAN_IN = 64

# Partial results are merged on the executors until they fit in this many bytes or only one remains.
MAX_COLLECT_BYTES = 8 * 2**20

InputReader = Callable[[Sequence[pa.Array]], Inputs]


def shard_count(rows: int) -> int:
    """Return the number of shards for a row count.

    Shard count and shard size both scale with its square root: 8 shards for 160,000 rows, 800 for 1.6 billion.
    """
    return max(1, round(math.sqrt(rows) / 50))


def sum_task_results(results: DataFrame, n_tasks: int, length: int) -> np.ndarray:
    """Sum the ``sums`` arrays of ``n_tasks`` tasks by tree aggregation. Each holds about ``length`` doubles."""
    while n_tasks > max(
        1, min(FAN_IN, MAX_COLLECT_BYTES // (length * np.dtype(np.float64).itemsize))
    ):
        n_tasks = math.ceil(n_tasks / FAN_IN)
        results = results.repartition(n_tasks).mapInArrow(add_results, "sums binary")
    return np.sum([np.frombuffer(row.sums) for row in results.collect()], axis=0)


@dataclass(frozen=True)
class EpochMetrics:
    """Error metrics after an epoch, on the original label scale. Holdout metrics are 0 without a holdout set."""

    epoch: int
    train_mse: float
    holdout_mae: float
    holdout_mse: float
    holdout_r2: float


def _early_stopping_scores(curve: list[EpochMetrics], settings: Network) -> list[float]:
    if settings.stop_on == "holdout":
        return [epoch.holdout_r2 for epoch in curve]
    return [-epoch.train_mse / 2 for epoch in curve]


def best_epoch(curve: list[EpochMetrics], settings: Network) -> int:
    """Return the best-scoring epoch (the earliest on ties), or the last epoch if early stopping is disabled."""
    return (
        len(curve)
        if settings.stop_on is None
        else int(np.argmax(_early_stopping_scores(curve, settings))) + 1
    )


def is_finished(curve: list[EpochMetrics], settings: Network) -> bool:
    """Return whether training has reached ``max_epochs`` or met the early stopping criterion."""
    best_score, stale_epochs = -math.inf, 0
    for score in _early_stopping_scores(curve, settings):
        stale_epochs = (
            0 if score >= best_score + settings.tolerance else stale_epochs + 1
        )
        best_score = max(best_score, score)
    return len(curve) >= settings.max_epochs or (
        settings.stop_on is not None and stale_epochs >= settings.patience
    )


def _vector_to_struct(vector_col: str) -> Column:
    """Convert a vector column to a struct for Arrow.

    Null indices are replaced with an empty array because Spark writes null lists very slowly.
    """
    fields = unwrap_udt(vector_col)
    indices = coalesce(fields["indices"], array().cast("array<int>"))
    return struct(
        indices.alias("indices"), fields["values"].cast("array<float>").alias("values")
    )


def _encode_weights(weights: np.ndarray) -> str:
    return base64.b64encode(weights.astype("<f4").tobytes()).decode()


def _decode_weights(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<f4")


@dataclass(frozen=True)
class _Progress:
    """A checkpoint for resuming training. ``state`` is one epoch ahead of ``curve`` and not yet evaluated."""

    state: np.ndarray
    steps: int
    best_weights: np.ndarray
    curve: list[EpochMetrics]

    def save(self, checkpoint_dir: Folder) -> None:
        data = asdict(self) | {
            "state": _encode_weights(self.state),
            "best_weights": _encode_weights(self.best_weights),
        }
        checkpoint_dir.publish_text(
            f"epochs/{len(self.curve):06d}.json", json.dumps(data)
        )

    @classmethod
    def restore(cls, checkpoint_dir: Folder | None) -> "_Progress | None":
        if checkpoint_dir is None or not (
            filenames := checkpoint_dir.children("epochs")
        ):
            return None
        data = json.loads(checkpoint_dir.read_text(f"epochs/{filenames[-1]}"))
        curve = [EpochMetrics(**epoch) for epoch in data["curve"]]
        return cls(
            _decode_weights(data["state"]).reshape(3, -1),
            data["steps"],
            _decode_weights(data["best_weights"]),
            curve,
        )


class NetworkModel(JsonStateModel):
    """A fitted neural network that adds a prediction column."""

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the metrics for each epoch. ``is_best`` marks the epoch whose weights this model uses."""
        rows = [
            (*epoch, epoch[0] == self.learned["best_epoch"])
            for epoch in self.learned["curve"]
        ]
        metrics_schema = "train_mse double, holdout_mae double, holdout_mse double, holdout_r2 double"
        return create_local_df(
            spark, rows, f"epoch int, {metrics_schema}, is_best boolean"
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        layers = Layers(tuple(self.learned["widths"]))
        weights = _decode_weights(self.learned["weights"]).astype(np.float64)
        label_mean = self.learned["centre"]
        label_stddev = self.learned["spread"]
        input_cols, read_inputs = self._inputs()

        @arrow_udf("double")
        def predict_udf(*columns: pa.Array) -> pa.Array:
            outputs = layers.predict(weights, read_inputs(columns))
            # Round so identical rows agree: the low-order bits of a matrix product depend on a row's batch position.
            return pa.array(label_mean + label_stddev * outputs.round(7))

        return rows.withColumn(self.learned["prediction"], predict_udf(*input_cols))

    def _inputs(self) -> tuple[list[Column], InputReader]:
        """Return the input columns and a function that converts their Arrow arrays to network inputs."""
        width = self.learned["widths"][0]
        return [
            _vector_to_struct(self.learned["features"])
        ], lambda columns: vectors_to_matrix(columns[0], width, np.float64)


@dataclass(frozen=True)
class _Trainer:
    """Runs training and evaluation passes over cached shards."""

    settings: Network
    layers: Layers
    shards: DataFrame
    shard_count: int
    summary: Row
    seed: int
    read: ExampleReader

    def first_epoch(self) -> _Progress:
        weights = self.layers.initial_weights(self.seed)
        initial = _Progress(
            np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]),
            0,
            weights,
            [],
        )
        return self._pass(initial, scores=False, learns=True)[1]

    def next_epoch(self, progress: _Progress, should_train: bool) -> _Progress:
        """Evaluate the current weights and, if ``should_train`` is set, train the next epoch in the same pass."""
        totals, updated = self._pass(progress, scores=True, learns=should_train)
        summary = self.summary
        n_holdout = max(self.summary.holdout_rows, 1)
        holdout_mse = totals["holdout_squared"] * summary.spread**2 / n_holdout
        metrics = EpochMetrics(
            epoch=len(progress.curve) + 1,
            train_mse=totals["train_squared"]
            * summary.spread**2
            / totals["train_rows"],
            holdout_mae=totals["holdout_absolute"] * summary.spread / n_holdout,
            holdout_mse=holdout_mse,
            holdout_r2=(
                1 - holdout_mse / summary.holdout_variance
                if summary.holdout_variance
                else 0.0
            ),
        )
        curve = [*progress.curve, metrics]
        is_best = best_epoch(curve, self.settings) == metrics.epoch
        return replace(
            updated,
            curve=curve,
            best_weights=progress.state[0] if is_best else progress.best_weights,
        )

    def _pass(
        self, progress: _Progress, scores: bool, learns: bool
    ) -> tuple[dict[str, float], _Progress]:
        settings = self.settings
        optimizer = OptimizerConfig(
            settings.learning_rate,
            settings.batch_size,
            settings.loss,
            settings.l2,
            self.seed,
        )
        task = ShardPass(
            self.layers,
            progress.state,
            progress.steps,
            scores,
            optimizer if learns else None,
            self.read,
        )
        sums = sum_task_results(
            self.shards.mapInArrow(task.run, "sums binary"),
            self.shard_count,
            progress.state.size,
        )

        totals = dict(zip(METRIC_FIELDS, sums[: len(METRIC_FIELDS)].tolist()))
        state = (
            (sums[len(METRIC_FIELDS) :] / totals["train_rows"])
            .astype(np.float32)
            .reshape(3, -1)
        )
        return totals, replace(
            progress,
            state=state,
            steps=round(totals["weighted_steps"] / totals["train_rows"]),
        )


class NetworkRegressor(Estimator):
    """Trains a neural network regressor on the output column of a ``VectorAssembler``.

    Args:
        holdout: Boolean column marking rows to evaluate after each epoch and exclude from training. If
            omitted, a random fraction is held out when early stopping uses holdout metrics.
        progress: Directory for per-epoch checkpoints. Fitting again resumes from the latest checkpoint.
        shards: Number of shards to train on. Defaults to the result of ``shard_count``.
        is_shuffled: Whether the input is already randomly shuffled into that many partitions.
    """

    def __init__(
        self,
        settings: Network,
        features: str,
        label: str,
        prediction: str = "prediction",
        seed: int = 42,
        holdout: str | None = None,
        progress: Folder | None = None,
        shards: int | None = None,
        is_shuffled: bool = False,
    ) -> None:
        super().__init__()
        self.settings = settings
        self.features = features
        self.label = label
        self.prediction = prediction
        self.seed = seed
        self.holdout = holdout
        self.progress = progress
        self.shards = shards
        self.is_shuffled = is_shuffled

    @property
    def held_out_share(self) -> float:
        """The fraction of rows to hold out at random when no holdout column is given."""
        return (
            self.settings.holdout_share if self.settings.stop_on == "holdout" else 0.0
        )

    def _fit(self, rows: DataFrame) -> NetworkModel:
        width = rows.schema[self.features].metadata["ml_attr"]["num_attrs"]
        examples_df = self._examples(rows)
        summary = self.summarize(examples_df)
        standardized_label = (col("label") - summary.centre) / (summary.spread or 1.0)
        examples_df = examples_df.withColumn("label", standardized_label.cast("float"))
        n_shards = self.shards or shard_count(summary.train_rows)
        examples_df = (
            examples_df
            if self.is_shuffled
            else shuffle_rows(examples_df, n_shards, self.seed)
        )

        with cached(examples_df.mapInArrow(pack, "batch binary")) as shards:
            model_state = self.train(
                shards, n_shards, partial(read_vectors, width=width), width, summary
            )
        return NetworkModel(model_state | {"features": self.features})

    def train(
        self,
        shards: DataFrame,
        n_shards: int,
        reader: ExampleReader,
        width: int,
        summary: Row,
    ) -> dict[str, Any]:
        """Run the training loop over ``n_shards`` partitions of packed batches and return the model state."""
        layers = Layers((width, *self.settings.hidden, 1))
        trainer = _Trainer(
            self.settings, layers, shards, n_shards, summary, self.seed, reader
        )
        progress = _Progress.restore(self.progress) or trainer.first_epoch()
        while not is_finished(progress.curve, self.settings):
            # Always train ahead when checkpointing, since the run may be resumed with a higher max_epochs.
            should_train = (
                self.progress is not None
                or len(progress.curve) + 1 < self.settings.max_epochs
            )
            progress = trainer.next_epoch(progress, should_train)
            log.info("%s: %s", self.prediction, progress.curve[-1])
            if self.progress is not None:
                progress.save(self.progress)
        return {
            "prediction": self.prediction,
            "widths": list(layers.widths),
            "weights": _encode_weights(progress.best_weights),
            "centre": summary.centre,
            "spread": summary.spread,
            "curve": [astuple(epoch) for epoch in progress.curve],
            "best_epoch": best_epoch(progress.curve, self.settings),
        }

    def _examples(self, rows: DataFrame) -> DataFrame:
        held_out = (
            rand(self.seed) < self.held_out_share
            if self.holdout is None
            else col(self.holdout)
        )
        return rows.select(
            _vector_to_struct(self.features).alias("features"),
            col(self.label).alias("label"),
            held_out.alias("held_out"),
        )

    def summarize(self, examples_df: DataFrame) -> Row:
        """Compute ``label`` counts and summary statistics for the training and holdout sets, split by ``held_out``."""
        y_train = when(~col("held_out"), col("label"))
        y_holdout = when(col("held_out"), col("label"))
        summary = examples_df.agg(
            count(y_train).alias("train_rows"),
            count(y_holdout).alias("holdout_rows"),
            avg(y_train).alias("centre"),
            when(F.min(y_train) < F.max(y_train), stddev_pop(y_train))
            .otherwise(0.0)
            .alias("spread"),
            when(F.min(y_holdout) < F.max(y_holdout), var_pop(y_holdout)).alias(
                "holdout_variance"
            ),
        ).first()
        if not summary.train_rows:
            raise TooFewRowsError(f"no training rows for {self.label}")
        return summary

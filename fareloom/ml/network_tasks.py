"""Executor-side code for a ReLU network: read Arrow batches, compute errors and apply Adam updates.

This module is serialized to executors with the task, so it imports nothing else from the library.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
MOMENTUM_DECAY = 0.9
VARIANCE_DECAY = 0.999
EPSILON = 1e-8
NEGLIGIBLE = 1e-20

# Score rows in chunks small enough for their activations to stay in the CPU cache.
SCORING_BATCH_SIZE = 400

# The leading fields of a task result. The weights and Adam's two moments follow, multiplied by the training row count.
METRIC_FIELDS = (
    "train_rows",
    "train_squared",
    "holdout_squared",
    "holdout_absolute",
    "weighted_steps",
)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix that stores a fixed number of distinct column indices (``slots``) and values per row."""

    slots: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.slots)

    def __getitem__(self, rows: np.ndarray | slice) -> "SparseRows":
        return SparseRows(self.slots[rows], self.values[rows], self.width)

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        active_cols, submatrix = self.compact
        return submatrix @ matrix.take(active_cols, axis=0)

    @cached_property
    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """The column indices used by any row, and the dense submatrix of those columns."""
        is_active = np.bincount(self.slots.ravel(), minlength=self.width) > 0
        active_cols = np.flatnonzero(is_active)
        index_map = is_active.cumsum() - 1
        submatrix = np.zeros((len(self), len(active_cols)), self.values.dtype)
        submatrix[np.arange(len(self))[:, None], index_map[self.slots]] = self.values
        return active_cols, submatrix


Inputs = np.ndarray | SparseRows

# Returns a batch's inputs, standardized labels and holdout mask.
ExampleReader = Callable[[pa.RecordBatch], tuple[Inputs, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Layers:
    """A network's layer widths from input to output. Weights and biases are stored in one flat array."""

    widths: tuple[int, ...]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return Glorot-uniform weights and zero biases."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.widths)),
            np.float32,
        )
        for matrix, _ in self._unpack(weights):
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(
                6 / sum(matrix.shape)
            )
        return weights

    def predict(self, weights: np.ndarray, inputs: Inputs) -> np.ndarray:
        """Return the prediction for each input row."""
        chunks = (
            inputs[i : i + SCORING_BATCH_SIZE]
            for i in range(0, len(inputs) or 1, SCORING_BATCH_SIZE)
        )
        return np.concatenate(
            [self._activations(weights, chunk)[-1][:, 0] for chunk in chunks]
        )

    def gradient(
        self,
        weights: np.ndarray,
        inputs: Inputs,
        labels: np.ndarray,
        loss: str,
        l2: float,
    ) -> np.ndarray:
        """Compute the gradient of the summed loss plus half the L2 penalty, divided by the batch size."""
        *activations, output = self._activations(weights, inputs)
        error = output - labels[:, None]
        delta = np.sign(error) if loss == "absolute" else error
        gradient = np.empty_like(weights)
        layers = list(zip(self._unpack(weights), self._unpack(gradient), activations))
        for (matrix, _), (matrix_grad, bias_grad), layer_in in reversed(layers):
            active_cols, submatrix = (
                layer_in.compact
                if isinstance(layer_in, SparseRows)
                else (slice(None), layer_in)
            )
            np.multiply(matrix, l2, out=matrix_grad)
            matrix_grad[active_cols] += submatrix.T @ delta
            bias_grad[:] = delta.sum(axis=0)
            if layer_in is not inputs:
                delta = delta.dot(matrix.T) * (layer_in > 0)
        return gradient / len(labels)

    def _activations(self, weights: np.ndarray, inputs: Inputs) -> list[np.ndarray]:
        *hidden_layers, (output_matrix, output_bias) = self._unpack(weights)
        activations = [inputs]
        for matrix, bias in hidden_layers:
            pre_activation = activations[-1] @ matrix
            pre_activation += bias
            activations.append(np.maximum(pre_activation, 0, out=pre_activation))
        return [*activations, activations[-1] @ output_matrix + output_bias]

    def _unpack(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        layers, offset = [], 0
        for fan_in, fan_out in pairwise(self.widths):
            block = weights[offset : offset + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            layers.append((block[:-1], block[-1]))
            offset += block.size
        return layers


def vectors_to_matrix(vectors: pa.StructArray, width: int, dtype: type) -> np.ndarray:
    """Convert vectors to the rows of a dense matrix. Only sparse input vectors have indices."""
    values = vectors.field("values")
    lengths = values.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.flatten().to_numpy().reshape(-1, width).astype(dtype, copy=False)
    is_sparse = np.repeat(
        vectors.field("indices").value_lengths().to_numpy() > 0, lengths
    )
    col_indices = np.arange(lengths.sum()) - np.repeat(
        lengths.cumsum() - lengths, lengths
    )
    col_indices[is_sparse] = vectors.field("indices").flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.repeat(np.arange(len(vectors)), lengths), col_indices] = (
        values.flatten().to_numpy()
    )
    return matrix


def read_vectors(
    batch: pa.RecordBatch, width: int
) -> tuple[Inputs, np.ndarray, np.ndarray]:
    """Return the ``features``, ``label`` and ``held_out`` columns of a batch as arrays."""
    inputs = vectors_to_matrix(batch["features"], width, np.float32)
    return (
        inputs,
        batch["label"].to_numpy(),
        batch["held_out"].to_numpy(zero_copy_only=False),
    )


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one compressed binary value that Spark can cache and read without per-row conversion."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def unpack(packed_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the batches written by ``pack``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for packed_batch in packed_batches:
        for payload in packed_batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_py(), options=options)


def add_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the results of several tasks element-wise."""
    results = (
        np.frombuffer(payload.as_buffer())
        for batch in batches
        for payload in batch["sums"]
    )
    if (first := next(results, None)) is not None:
        yield _to_result_batch(sum(results, first))


def _to_result_batch(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"sums": [sums.astype(np.float64).tobytes()]})


@dataclass(frozen=True)
class OptimizerConfig:
    """Hyperparameters and update rule for mini-batch Adam."""

    learning_rate: float
    batch_size: int
    loss: str
    l2: float
    seed: int

    def batches(self, rows: np.ndarray, steps: int) -> list[np.ndarray]:
        """Split row indices into near-equal mini-batches, shuffled differently each epoch."""
        shuffled = np.random.default_rng([self.seed, steps]).permutation(rows)
        return (
            np.array_split(shuffled, math.ceil(len(shuffled) / self.batch_size))
            if len(shuffled)
            else []
        )

    def step(self, state: np.ndarray, gradient: np.ndarray, steps: int) -> None:
        """Update the weights and Adam's moments in place."""
        weights, momentum, variance = state
        momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
        variance += (1 - VARIANCE_DECAY) * (gradient * gradient - variance)
        step_size = (
            self.learning_rate
            * (1 - VARIANCE_DECAY**steps) ** 0.5
            / (1 - MOMENTUM_DECAY**steps)
        )
        weights -= step_size * momentum / (np.sqrt(variance) + EPSILON)


@dataclass(frozen=True)
class ShardPass:
    """One pass over a shard that evaluates the shared weights, trains a local copy of them, or both.

    ``start`` has three rows: the weights, and Adam's first and second moment estimates.
    """

    layers: Layers
    start: np.ndarray
    steps: int
    scores: bool
    descent: OptimizerConfig | None
    read: ExampleReader

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Process packed batches one at a time and yield a single task result."""
        state = self.start.copy()
        steps = self.steps
        optimizer = self.descent
        train_rows, error_sums = 0, np.zeros(3)
        for batch in unpack(batches):
            inputs, labels, held_out = self.read(batch)
            train_rows += np.count_nonzero(~held_out)
            if self.scores:
                errors = (self.layers.predict(self.start[0], inputs) - labels).astype(
                    np.float64
                )
                train_err = errors[~held_out]
                holdout_err = errors[held_out]
                error_sums += [
                    train_err @ train_err,
                    holdout_err @ holdout_err,
                    np.abs(holdout_err).sum(),
                ]
            for idx in (
                optimizer.batches(np.flatnonzero(~held_out), steps) if optimizer else ()
            ):
                steps += 1
                gradient = self.layers.gradient(
                    state[0], inputs[idx], labels[idx], optimizer.loss, optimizer.l2
                )
                optimizer.step(state, gradient, steps)
            # Flush tiny values to zero: inactive units decay into subnormal floats, which are very slow on CPUs.
            state[np.abs(state) < NEGLIGIBLE] = 0
        yield _to_result_batch(
            np.concatenate(
                [[train_rows], error_sums, train_rows * np.append(steps, state)]
            )
        )

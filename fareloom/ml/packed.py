"""Train linear models and networks on large datasets from one shared set of packed Arrow batches.

Building, scaling and converting a Spark ML vector for every row and model costs more than the training itself.
Instead, rows are converted to Arrow once and scaled per batch. The models match those trained on vectors.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    lit,
    monotonically_increasing_id,
    rand,
    stddev_pop,
)

from fareloom.ml import packed_tasks
from fareloom.ml.base import JsonStateModel
from fareloom.ml.least_squares import linear_prediction
from fareloom.ml.network import (
    InputReader,
    NetworkModel,
    NetworkRegressor,
    sum_task_results,
)
from fareloom.ml.network_tasks import pack, unpack
from fareloom.ml.packed_tasks import (
    RANDOM_DRAW_COLUMN,
    PackedExampleReader,
    GramMatrixPass,
    FeatureLayout,
)

cloudpickle.register_pickle_by_value(packed_tasks)

ROW_NUMBER = "_row"


def pack_rows(df: DataFrame, seed: int) -> DataFrame:
    """Add a row ID and random draw to numeric rows and pack them into compressed batches.

    Partitioning and row order are preserved.
    """
    extra_cols = monotonically_increasing_id().alias(ROW_NUMBER), rand(seed).alias(
        RANDOM_DRAW_COLUMN
    )
    return df.select(
        *(col(name).cast("double") for name in df.columns), *extra_cols
    ).mapInArrow(pack, "batch binary")


class ColumnLinearModel(JsonStateModel):
    """Adds a linear prediction using one coefficient per numeric feature and per category level."""

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric_term = linear_prediction(
            self.learned["coefficients"], [_number(c) for c in self.learned["numbers"]]
        )
        effects = (
            get(lit(values), col(name).cast("int"))
            for name, values in self.learned["effects"].items()
        )
        return df.withColumn(self.learned["prediction"], sum(effects, numeric_term))


class ColumnNetworkModel(NetworkModel):
    """A network model that reads scalar feature columns and scales them internally."""

    def _inputs(self) -> tuple[list[Column], InputReader]:
        layout = FeatureLayout(**self.learned["slots"])
        return [
            _number(name) for name in layout.columns
        ], lambda columns: layout.inputs(columns, np.float64)


def _number(name: str) -> Column:
    return col(name).cast("double")


@dataclass(frozen=True)
class ScaledRows:
    """Packed training rows and their scaling statistics.

    Attributes:
        means: Means of the numeric features, followed by those of the labels.
        deviations: Standard deviations of all feature slots, followed by those of the labels.
    """

    batches: DataFrame
    slots: FeatureLayout
    labels: list[str]
    means: list[float]
    deviations: np.ndarray

    def fit_network(self, estimator: NetworkRegressor) -> ColumnNetworkModel:
        """Train a network, using each partition of ``batches`` as a shard."""
        label = estimator.label
        fraction = estimator.held_out_share

        def read_labels(
            packed_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rb in unpack(packed_batches):
                yield pa.record_batch(
                    {
                        "label": rb[label],
                        "held_out": rb[RANDOM_DRAW_COLUMN].to_numpy() < fraction,
                    }
                )

        summary = estimator.summarize(
            self.batches.mapInArrow(read_labels, "label double, held_out boolean")
        )
        reader = PackedExampleReader(
            self.slots, label, summary.centre, summary.spread or 1.0, fraction
        )
        state = estimator.train(
            self.batches, estimator.shards, reader.read, len(self.slots.scale), summary
        )
        return ColumnNetworkModel(state | {"slots": asdict(self.slots)})

    def fit_linear(
        self, label: str, prediction: str, reg_param: float
    ) -> ColumnLinearModel:
        """Fit least squares with an intercept in one pass.

        ``reg_param`` is the L2 penalty on the standardized coefficients, as in Spark ML.
        """
        task = GramMatrixPass(self.slots, self.labels, self.means)
        cores = self.batches.sparkSession.sparkContext.defaultParallelism
        sums = sum_task_results(
            self.batches.coalesce(cores).mapInArrow(task.run, "sums binary"),
            cores,
            task.size**2,
        )
        moments = sums.reshape(task.size, -1) / sums[-1]
        covariance = moments - np.outer(moments[-1], moments[-1])

        n_numeric = len(self.slots.shift)
        width = len(self.slots.scale)
        label_idx = width + self.labels.index(label)
        nonconstant = np.flatnonzero(self.deviations[:width])
        coefs = np.zeros(width)
        if self.deviations[label_idx]:
            stddevs = self.deviations[nonconstant]
            normal_matrix = covariance[np.ix_(nonconstant, nonconstant)] / np.outer(
                stddevs, stddevs
            )
            normal_matrix += (
                np.eye(len(nonconstant)) * reg_param / self.deviations[label_idx]
            )
            coefs[nonconstant] = (
                np.linalg.solve(
                    normal_matrix, covariance[nonconstant, label_idx] / stddevs
                )
                / stddevs
            )
        means = (
            moments[-1, :-1]
            + np.r_[
                self.means[:n_numeric],
                np.zeros(width - n_numeric),
                self.means[n_numeric:],
            ]
        )

        categoricals = zip(
            self.slots.columns[n_numeric:], self.slots.starts, self.slots.levels
        )
        return ColumnLinearModel(
            {
                "numbers": self.slots.columns[:n_numeric],
                "prediction": prediction,
                "coefficients": [
                    float(means[label_idx] - coefs @ means[:width]),
                    *coefs[:n_numeric].tolist(),
                ],
                "effects": {
                    name: [*coefs[start : start + size].tolist(), 0.0]
                    for name, start, size in categoricals
                },
            }
        )


def scale_rows(
    df: DataFrame,
    batches: DataFrame,
    n_rows: int,
    columns: Sequence[str],
    labels: Sequence[str],
    scaling: str,
) -> ScaledRows:
    """Compute the same statistics as Spark ML's scalers over all ``n_rows`` rows.

    Nominal columns must come last and are treated as one-hot encoded.
    """
    cardinalities = {
        name: df.schema[name].metadata.get("ml_attr", {}).get("num_vals")
        for name in columns
    }
    levels = {name: count - 1 for name, count in cardinalities.items() if count}
    n_numeric = len(columns) - len(levels)
    numeric_cols = map(_number, [*columns[:n_numeric], *labels])
    statistics = df.agg(
        *(array(avg(x), stddev_pop(x), F.max(F.abs(x))) for x in numeric_cols)
    ).first()
    means, stddevs, max_abs = np.array(statistics).T

    frequencies = []
    for name, n_levels in levels.items():
        counts = dict(df.groupBy(name).count().collect())
        frequencies += [counts.get(level, 0) / n_rows for level in range(n_levels)]
    feature_stddevs = np.r_[
        stddevs[:n_numeric], [math.sqrt(p * (1 - p)) for p in frequencies]
    ]

    if scaling == "max_abs":
        divisors = np.r_[
            np.where(max_abs[:n_numeric], max_abs[:n_numeric], 1),
            np.ones(len(frequencies)),
        ]
    else:
        divisors = np.where(
            feature_stddevs,
            feature_stddevs * math.sqrt(n_rows / max(n_rows - 1, 1)),
            math.inf,
        )
    # Skip centring when there are one-hot features, as it would make them dense.
    shift = (
        means[:n_numeric]
        if scaling == "standard" and not levels
        else np.zeros(n_numeric)
    )
    layout = FeatureLayout(
        list(columns), list(levels.values()), shift.tolist(), (1 / divisors).tolist()
    )
    return ScaledRows(
        batches,
        layout,
        list(labels),
        means.tolist(),
        np.r_[feature_stddevs, stddevs[n_numeric:]],
    )

"""Fit feature preprocessing and models as a single pipeline."""

import logging
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import and_
from typing import Literal

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import (
    MaxAbsScaler,
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from fareloom.functions.numbers import is_finite
from fareloom.ml.base import JsonStateModel, TooFewRowsError
from fareloom.ml.encoding import CategoryEncoder, CategoryModel
from fareloom.ml.forest import BinnedRows, ForestSpec, ForestModel, bin_rows
from fareloom.ml.imputing import FiniteImputer
from fareloom.ml.network import NetworkRegressor, shard_count
from fareloom.ml.packed import ScaledRows, pack_rows, scale_rows
from fareloom.ml.settings import Boosting, Forest, Linear, Network, Regressor
from fareloom.operators.sampling import shuffle_rows
from fareloom.session import cached, run_concurrently
from fareloom.sources.storage import new_scratch_path

log = logging.getLogger(__name__)

# Feature vector columns: unscaled for tree models, scaled for linear models and neural networks.
TREE_INPUT = "tree_features"
SCALED_INPUT = "scaled_features"

# Maximum number of bins per numeric feature, which limits the candidate split thresholds.
TREE_BINS = 96

# Each Spark ML estimator converts the training data separately, and random forests also cache it.
# Above this row count, models share a single copy instead.
SHARING_ROWS = 500_000

# Fitting a linear model on shared data computes the full Gram matrix. Wider vectors need Spark ML's own solvers.
SHARED_LINEAR_MAX_SLOTS = 2048

# A full set of one-hot columns is collinear with the intercept. A tiny L2 penalty selects the minimum-norm
# solution; other solutions would give extreme predictions for categories unseen in training.
LINEAR_PENALTY = 1e-8


@dataclass(frozen=True)
class Features:
    """Model features and their preprocessing. Only columns listed here are used as features.

    Attributes:
        numbers: Numeric columns.
        incomplete: Numeric columns that may have missing values, which are imputed with the training median.
        ordinal: Categorical columns, ordinal-encoded in sorted order for all models. Unseen values map to -1.
        one_hot: Categorical columns, encoded as sparse one-hot vectors for all models. Unseen values map to all zeros.
        scaling: Scaling method for linear models and neural networks. Tree models need no scaling.
        derived: Estimators whose fitted models add derived numeric features.
    """

    numbers: tuple[str, ...]
    incomplete: tuple[str, ...] = ()
    ordinal: tuple[str, ...] = ()
    one_hot: tuple[str, ...] = ()
    scaling: Literal["standard", "max_abs"] = "standard"
    derived: tuple[Estimator, ...] = ()

    @property
    def names(self) -> list[str]:
        """Feature names in vector order."""
        return [*self.numbers, *self.ordinal, *self.one_hot]

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from each feature name to its scalar column after imputation and encoding."""
        suffixes = dict.fromkeys(self.ordinal, "_code") | dict.fromkeys(
            self.one_hot, "_level"
        )
        return {name: name + suffixes.get(name, "") for name in self.names}

    def fit(
        self, rows: DataFrame, models: Collection[Regressor], labels: Sequence[str] = ()
    ) -> "Preparation":
        """Fit the preprocessing pipeline that builds the feature vectors for the given models.

        Models cannot be fitted on infinite values, so rows without finite ``labels`` are dropped and infinite
        feature values are treated as missing. The result includes counts of both.
        """
        train = rows.filter(has_finite_labels(labels))
        estimators = list(self.derived)
        double_cols = [
            name
            for name, dtype in train.dtypes
            if dtype == "double" and name in self.numbers
        ]
        if double_cols or self.incomplete:
            estimators.append(FiniteImputer(double_cols, by_median=self.incomplete))
        if self.ordinal or self.one_hot:
            estimators.append(CategoryEncoder([*self.ordinal, *self.one_hot]))
        conditions = [
            has_finite_labels(labels),
            ~has_finite_labels(labels),
            *(F.abs(name) == math.inf for name in double_cols),
        ]
        collect_counts = rows.agg(*map(count_if, conditions)).first
        counts, *fitted_stages = run_concurrently(
            train.sparkSession,
            [collect_counts, *(partial(e.fit, train) for e in estimators)],
        )
        row_count, unlabelled_count, *infinite_counts = counts
        if not row_count:
            raise TooFewRowsError("there are no training rows")
        infinite_values = {
            name: count for name, count in zip(double_cols, infinite_counts) if count
        }
        if unlabelled_count:
            log.warning(
                "%d training rows have no finite %s and are not fitted",
                unlabelled_count,
                " or ".join(labels),
            )
        if infinite_values:
            log.warning(
                "infinite values are filled like missing ones: %s", infinite_values
            )

        pipeline_model = Pipeline(stages=[*fitted_stages, *self._vector_steps()]).fit(
            train
        )
        return Preparation(
            self, pipeline_model, row_count, unlabelled_count, infinite_values
        ).scaled_for(models, train)

    def _vector_steps(self) -> list:
        level_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in self.one_hot]
            for suffix in ("level", "one_hot")
        )
        input_cols = [
            *self.numbers,
            *(f"{name}_code" for name in self.ordinal),
            *one_hot_cols,
        ]
        encoders = (
            [OneHotEncoder(inputCols=level_cols, outputCols=one_hot_cols)]
            if level_cols
            else []
        )
        return [*encoders, VectorAssembler(inputCols=input_cols, outputCol=TREE_INPUT)]

    def scaler(self) -> Estimator:
        """Return the scaler that converts the tree feature vector into input for linear models and networks."""
        column_params = {"inputCol": TREE_INPUT, "outputCol": SCALED_INPUT}
        # Centring would densify sparse vectors; the model's intercept or biases absorb the mean.
        is_dense = not self.one_hot
        return (
            MaxAbsScaler(**column_params)
            if self.scaling == "max_abs"
            else StandardScaler(**column_params, withMean=is_dense)
        )


def _has_model_type(models: Collection[Regressor], *model_types: type) -> bool:
    return any(isinstance(model, model_types) for model in models)


def has_finite_labels(labels: Sequence[str]) -> Column:
    """Return a boolean column that is true when all of a row's labels are finite."""
    return reduce(
        and_, (is_finite(label).eqNullSafe(True) for label in labels), lit(True)
    )


@dataclass(frozen=True)
class Preparation:
    """A feature spec with its fitted preprocessing pipeline and training data statistics."""

    features: Features
    steps: PipelineModel
    train_rows: int
    unlabelled_rows: int
    infinite_values: Mapping[str, int]

    def scaled_for(
        self, models: Collection[Regressor], train: DataFrame
    ) -> "Preparation":
        """Return a copy with a fitted scaler appended, or ``self`` if no model needs scaled features."""
        if not _has_model_type(models, Linear, Network):
            return self
        scaler = self.features.scaler().fit(self.steps.transform(train))
        return replace(self, steps=PipelineModel([*self.steps.stages, scaler]))

    def plain_columns(self, rows: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Return the imputed, encoded features and the labels as scalar columns, which are far smaller than vectors."""
        scalar_pipeline = PipelineModel(
            [stage for stage in self.steps.stages if isinstance(stage, JsonStateModel)]
        )
        return scalar_pipeline.transform(rows).select(
            *dict.fromkeys([*self.features.columns.values(), *labels])
        )

    def vectors(self, encoded_df: DataFrame, labels: Sequence[str]) -> DataFrame:
        """Assemble feature vectors from the output of ``plain_columns`` and return them with the labels."""
        vector_pipeline = PipelineModel(
            [
                stage
                for stage in self.steps.stages
                if not isinstance(stage, JsonStateModel)
            ]
        )
        vector_df = vector_pipeline.transform(encoded_df)
        return vector_df.select(
            *(name for name in (TREE_INPUT, SCALED_INPUT) if name in vector_df.columns),
            *labels,
        )

    def feature_of_slot(self) -> list[str]:
        """Return the source feature name for each vector index."""
        names = [*self.features.numbers, *self.features.ordinal]
        for encoder in (
            stage for stage in self.steps.stages if isinstance(stage, CategoryModel)
        ):
            for name in self.features.one_hot:
                names += [name] * max(len(encoder.categories(name)), 1)
        return names


@dataclass(frozen=True)
class FittedModels:
    """Fitted models that share one preprocessing pipeline, keyed by prediction column name."""

    preparation: Preparation
    models: Mapping[str, Model]

    def pipeline(self) -> PipelineModel:
        """Combine the preprocessing stages and all models into one pipeline for scoring or saving."""
        return PipelineModel([*self.preparation.steps.stages, *self.models.values()])

    def single(self, prediction: str, alias: str) -> PipelineModel:
        """Return a pipeline of the preprocessing stages and one model, with its prediction copied to ``alias``."""
        alias_stage = SQLTransformer(
            statement=f"SELECT *, {prediction} AS {alias} FROM __THIS__"
        )
        return PipelineModel(
            [*self.preparation.steps.stages, self.models[prediction], alias_stage]
        )

    def importances(self, prediction: str) -> dict[str, float]:
        """Return a tree model's feature importances (share of error reduction), or an empty dict for other models."""
        if isinstance(self.models[prediction], ForestModel):
            return self.models[prediction].importances
        scores = getattr(self.models[prediction], "featureImportances", None)
        totals: dict[str, float] = {}
        for name, score in zip(
            self.preparation.feature_of_slot(),
            () if scores is None else scores.toArray().tolist(),
        ):
            totals[name] = totals.get(name, 0.0) + score
        return totals


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data, randomly shuffled into ``shards`` partitions and reusable across models.

    For large datasets, all forests share ``binned``, and all linear models and networks share ``scaled``.
    """

    preparation: Preparation
    rows: DataFrame
    shards: int
    binned: BinnedRows | None = None
    scaled: ScaledRows | None = None

    def estimator(
        self, model: Regressor, label: str, prediction: str, seed: int
    ) -> Estimator:
        """Build the Spark ML estimator for the given model settings."""
        column_params = {"labelCol": label, "predictionCol": prediction}
        match model:
            case Linear():
                return LinearRegression(
                    **column_params, featuresCol=SCALED_INPUT, regParam=LINEAR_PENALTY
                )
            case Forest():
                return RandomForestRegressor(
                    **column_params,
                    **self._tree_params(model, seed),
                    numTrees=model.n_trees,
                    minInstancesPerNode=model.smallest_leaf,
                    featureSubsetStrategy="all",
                )
            case Boosting():
                # Spark ML's squared-error gradient is twice the residual, so halve the step size.
                return GBTRegressor(
                    **column_params,
                    **self._tree_params(model, seed),
                    maxIter=model.n_trees,
                    stepSize=model.learning_rate / 2,
                    minInstancesPerNode=model.min_leaf,
                    minInfoGain=model.min_gain / self.preparation.train_rows,
                )
        return NetworkRegressor(
            model,
            SCALED_INPUT,
            label,
            prediction,
            seed,
            shards=self.shards,
            is_shuffled=True,
        )

    def fit(
        self, tasks: Mapping[str, tuple[Regressor, str]], seed: int
    ) -> FittedModels:
        """Fit models concurrently. ``tasks`` maps each prediction column to its model settings and label column."""
        forests, fit_jobs = {}, {}
        for prediction, (model, label) in tasks.items():
            log.info(
                "fitting %s on %d rows: %s",
                prediction,
                self.preparation.train_rows,
                model,
            )
            if self.binned and isinstance(model, Forest):
                forests[prediction] = ForestSpec(model, label, prediction)
            elif self.scaled and isinstance(model, Linear):
                fit_jobs[prediction] = partial(
                    self.scaled.fit_linear, label, prediction, LINEAR_PENALTY
                )
            elif self.scaled and isinstance(model, Network):
                fit_jobs[prediction] = partial(
                    self.scaled.fit_network,
                    self.estimator(model, label, prediction, seed),
                )
            else:
                fit_jobs[prediction] = partial(
                    self.estimator(model, label, prediction, seed).fit, self.rows
                )
        forest_job = partial(self.fit_forests, list(forests.values()), seed)
        fitted_forests, *other_models = run_concurrently(
            self.rows.sparkSession, [forest_job, *fit_jobs.values()]
        )
        models = {**fitted_forests.models, **dict(zip(fit_jobs, other_models))}
        return FittedModels(
            self.preparation, {prediction: models[prediction] for prediction in tasks}
        )

    def fit_forests(self, forests: Sequence[ForestSpec], seed: int) -> FittedModels:
        """Fit forests on all rows, using shared passes if the data is binned and concurrent jobs otherwise."""
        if self.binned:
            models = self.binned.grow(forests, seed)
        else:
            fit_jobs = [
                partial(
                    self.fit_without, f.without, f.settings, f.label, f.prediction, seed
                )
                for f in forests
            ]
            models = run_concurrently(self.rows.sparkSession, fit_jobs)
        return FittedModels(
            self.preparation,
            {forest.prediction: model for forest, model in zip(forests, models)},
        )

    def fit_without(
        self,
        features: Collection[str],
        model: Forest,
        label: str,
        prediction: str,
        seed: int,
    ) -> Model:
        """Fit a forest that excludes the given features from both training and inference."""
        indices = [
            index
            for index, name in enumerate(self.preparation.feature_of_slot())
            if name not in features
        ]
        slicer = VectorSlicer(
            inputCol=TREE_INPUT, outputCol=f"{prediction}_features", indices=indices
        )
        forest = self.estimator(model, label, prediction, seed).setFeaturesCol(
            slicer.getOutputCol()
        )
        return Pipeline(stages=[slicer, forest]).fit(self.rows)

    def _tree_params(self, model: Forest | Boosting, seed: int) -> dict[str, object]:
        return {
            "featuresCol": TREE_INPUT,
            "maxDepth": model.max_depth,
            "maxBins": TREE_BINS,
            "seed": seed,
        }


@contextmanager
def training_set(
    train: DataFrame,
    features: Features,
    labels: Sequence[str],
    models: Collection[Regressor],
    seed: int,
    shards: int | None = None,
) -> Iterator[TrainingSet]:
    """Fit preprocessing for the given models and yield a training set that stays cached within the context.

    Rows are randomly shuffled into ``shards`` partitions. The default number comes from ``shard_count``.
    """
    sc = train.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # Boosting needs a checkpoint directory to truncate lineage, or hundreds of iterations overflow the stack.
        sc.setCheckpointDir(new_scratch_path(train.sparkSession, "checkpoints"))
    preparation = features.fit(train, (), labels)
    labelled_df = train.filter(has_finite_labels(labels))
    row_count = preparation.train_rows
    encoded_df = preparation.plain_columns(labelled_df, labels)
    shards = shards or shard_count(row_count)
    shuffled_df = shuffle_rows(encoded_df, shards, seed)
    if row_count <= SHARING_ROWS or (
        _has_model_type(models, Linear)
        and len(preparation.feature_of_slot()) > SHARED_LINEAR_MAX_SLOTS
    ):
        preparation = preparation.scaled_for(models, labelled_df)
        with cached(shuffled_df):
            yield TrainingSet(
                preparation, preparation.vectors(shuffled_df, labels), shards
            )
        return

    with (
        cached(shuffled_df) if _has_model_type(models, Boosting) else nullcontext(),
        cached(pack_rows(shuffled_df, seed)) as batches,
    ):
        binned = scaled = None
        if _has_model_type(models, Forest):
            binned = bin_rows(
                encoded_df,
                batches,
                row_count,
                features.columns,
                labels,
                TREE_BINS,
                seed,
            )
        if _has_model_type(models, Linear, Network):
            scaled = scale_rows(
                encoded_df,
                batches,
                row_count,
                list(features.columns.values()),
                labels,
                features.scaling,
            )
        yield TrainingSet(
            preparation,
            preparation.vectors(shuffled_df, labels),
            shards,
            binned,
            scaled,
        )


def fit_models(
    train: DataFrame,
    features: Features,
    label: str,
    models: Mapping[str, Regressor],
    seed: int,
    shards: int | None = None,
) -> FittedModels:
    """Fit a shared preprocessing pipeline and one model per prediction column, using only the training data."""
    with training_set(
        train, features, [label], models.values(), seed, shards
    ) as dataset:
        return dataset.fit(
            {name: (model, label) for name, model in models.items()}, seed
        )

"""Check that models sharing one compact copy of a large training set produce the same results as Spark ML."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor

from fareloom.ml import forest, forest_tasks, training
from fareloom.ml.forest_tasks import BootstrapSample
from fareloom.ml.network_tasks import Layers, SparseRows
from fareloom.ml.settings import Boosting, Forest, Linear, Network
from fareloom.ml.training import Features, fit_models, training_set
from fareloom.session import create_local_df
from tests.support import to_pandas

FEATURES = Features(("a", "b"), one_hot=("zone",))


@pytest.fixture(scope="module")
def rides(spark):
    rng = np.random.default_rng(0)
    a, b, zone = rng.integers(0, [[40], [6], [9]], (3, 3000)).tolist()
    y = np.sqrt(a) * b + 8 * np.isin(zone, (2, 5)) + rng.normal(size=3000)
    return create_local_df(
        spark, zip(a, b, zone, y), "a double, b int, zone bigint, y double"
    )


@pytest.fixture
def sharing(monkeypatch):
    monkeypatch.setattr(training, "SHARING_ROWS", 0)


@pytest.fixture
def no_copies(monkeypatch, sharing):
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("a forest copied the rows"),
    )


def with_unseen_zone(df):
    return df.unionByName(create_local_df(df.sparkSession, [(7, 3, 99, 0)], df.schema))


def test_binned_tree_without_bootstrap_matches_spark_ml(
    rides, sharing, monkeypatch, tmp_path
):
    monkeypatch.setattr(forest_tasks, "DRAWS", np.ones_like(forest_tasks.DRAWS))
    monkeypatch.setattr(forest, "SUMS_PER_PASS", 1200)
    settings = Forest(n_trees=1, max_depth=6, min_leaf=20)
    with training_set(rides, FEATURES, ["y"], [settings], seed=1, shards=3) as dataset:
        fitted = dataset.fit(
            {"found": (settings, "y"), "boosted": (Boosting(2, 0.5, max_depth=2), "y")},
            seed=1,
        )
        reference_model = (
            dataset.estimator(settings, "y", "expected", 1)
            .setBootstrap(False)
            .fit(dataset.rows)
        )
    fitted.pipeline().save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    scored_pdf = to_pandas(
        reference_model.transform(
            loaded_model.transform(with_unseen_zone(rides))
        ).select("found", "expected")
    )
    np.testing.assert_allclose(scored_pdf["found"], scored_pdf["expected"])
    assert fitted.importances("found")["a"] == pytest.approx(
        reference_model.featureImportances[0]
    )


def test_bootstrap_weights_are_poisson_deterministic_and_uncorrelated_across_trees_and_blocks():
    row_ids = np.arange(200_000)
    weights = BootstrapSample(1, 0, None).draws(row_ids)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.01
    )
    assert (weights == BootstrapSample(1, 0, None).draws(row_ids)).all()
    for other_weights in (
        BootstrapSample(1, 1, None).draws(row_ids),
        BootstrapSample(1, 0, None).draws(row_ids + len(row_ids)),
    ):
        assert abs(np.corrcoef(weights, other_weights)[0, 1]) < 0.01


@pytest.mark.parametrize(
    "features",
    [
        Features(("a", "b")),
        Features(("a", "b"), ordinal=("zone",), scaling="max_abs"),
        FEATURES,
    ],
)
def test_linear_and_network_predictions_match_without_feature_vectors(
    rides, monkeypatch, features
):
    models = {
        "line": Linear(),
        "net": Network((8,), max_epochs=2, learning_rate=0.01, stop_on="holdout"),
    }

    def fit_and_predict():
        fitted = fit_models(rides, features, "y", models, seed=1, shards=2)
        return to_pandas(
            fitted.pipeline().transform(with_unseen_zone(rides)).select(*models)
        )

    expected = fit_and_predict()
    monkeypatch.setattr(training, "SHARING_ROWS", 0)
    for estimator in (LinearRegression, StandardScaler):
        monkeypatch.setattr(
            estimator, "_fit", lambda *_: pytest.fail("vectors were built")
        )
    np.testing.assert_allclose(fit_and_predict(), expected, atol=1e-4)


def test_sparse_batch_uses_only_active_one_hot_columns_and_matches_dense():
    rng = np.random.default_rng(0)
    layers = Layers((500, 4, 1))
    indices = np.column_stack(
        [np.zeros(30, int), rng.integers(1, 6, 30), rng.integers(495, 500, 30)]
    )
    sparse = SparseRows(indices, rng.normal(size=(30, 3)), 500)
    dense = np.zeros((30, 500))
    np.put_along_axis(dense, indices, sparse.values, axis=1)
    weights = rng.normal(size=len(layers.initial_weights(0)))
    labels = rng.normal(size=30)

    assert sparse.compact[1].shape == (30, 11)
    np.testing.assert_allclose(
        layers.predict(weights, sparse), layers.predict(weights, dense)
    )
    np.testing.assert_allclose(
        *(layers.gradient(weights, x, labels, "squared", 0.1) for x in (sparse, dense))
    )

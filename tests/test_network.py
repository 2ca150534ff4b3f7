from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from fareloom import Study
from fareloom.ml import network
from fareloom.ml.evaluation import scores
from fareloom.ml.network import EpochMetrics, NetworkRegressor, best_epoch, is_finished
from fareloom.ml.network_tasks import Layers
from fareloom.ml.settings import Linear, Network
from fareloom.ml.training import Features, fit_models
from fareloom.plans.trip_forecasts import FARE_NETWORK, fare_network_early_stopping
from fareloom.session import create_local_df
from fareloom.sources.storage import Folder
from tests.light_models import TRIP_NETWORK
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    run_reference_sql,
    stopping_at,
    to_pandas,
)


@pytest.fixture(scope="module")
def saddle(spark):
    """Return data whose label depends on the product of two features, which a linear model cannot fit."""
    a, b = np.random.default_rng(0).uniform(-1, 1, (2, 8000))
    return create_local_df(
        spark, zip(a, b, 50 + 10 * a * b), "a double, b double, y double"
    )


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_gradient_matches_finite_differences(loss):
    rng = np.random.default_rng(0)
    layers = Layers((3, 4, 2, 1))
    weights = rng.normal(size=len(layers.initial_weights(0)))
    features = rng.normal(size=(9, 3))
    labels = rng.normal(size=9)

    def compute_loss(params):
        errors = layers.predict(params, features) - labels
        return np.mean(np.abs(errors) if loss == "absolute" else errors**2 / 2)

    expected = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    np.testing.assert_allclose(
        layers.gradient(weights, features, labels, loss, l2=0), expected, atol=1e-6
    )


def test_sharded_network_outperforms_linear_model_on_nonlinear_data(saddle):
    models = {
        "line": Linear(),
        "net": Network((32, 16), max_epochs=6, learning_rate=0.01, batch_size=32),
    }
    fitted = fit_models(
        saddle.where("hash(a) > 0"), Features(("a", "b")), "y", models, seed=1, shards=2
    )
    holdout_df = fitted.pipeline().transform(saddle.where("hash(a) <= 0"))
    r2 = {
        row.model: row.r2
        for row in scores(holdout_df, dict.fromkeys(models, "y")).collect()
    }
    assert r2["line"] < 0.05 and r2["net"] > 0.95


def test_models_train_with_more_shards_than_cores(spark, saddle):
    num_shards = spark.sparkContext.defaultParallelism + 1
    linear_df = saddle.selectExpr("a", "b", "3 * a - b AS y")
    models = {
        "line": Linear(),
        "net": Network((16,), max_epochs=4, learning_rate=0.02, batch_size=8),
    }
    scored_df = (
        fit_models(
            linear_df, Features(("a", "b")), "y", models, seed=1, shards=num_shards
        )
        .pipeline()
        .transform(linear_df)
    )
    assert all(
        row.r2 > 0.95 for row in scores(scored_df, dict.fromkeys(models, "y")).collect()
    )


def test_tree_aggregation_matches_flat_aggregation(spark, saddle, monkeypatch):
    train_df = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(saddle)
    estimator = NetworkRegressor(
        Network((8,), max_epochs=2, learning_rate=0.02), "x", "y", shards=8
    )
    expected_df = estimator.fit(train_df).learning_curve(spark)
    monkeypatch.setattr(network, "FAN_IN", 2)
    assert_same_rows(estimator.fit(train_df).learning_curve(spark), expected_df)


def test_patience_counts_epochs_without_improvement_over_best_score():
    settings = Network(stop_on="holdout", tolerance=0.01, patience=3)
    curve = [
        EpochMetrics(epoch, 1.0, 1.0, 1.0, r2)
        for epoch, r2 in enumerate([0.5, 0.4, 0.6, 0.606, 0.612, 0.612], 1)
    ]
    assert [is_finished(curve[:num_epochs], settings) for num_epochs in range(7)] == [
        False
    ] * 6 + [True]
    assert best_epoch(curve, settings) == 5
    assert is_finished(curve[:2], replace(settings, max_epochs=2))
    assert not is_finished(curve, replace(settings, stop_on=None))


def test_early_stopping_saves_model_from_best_epoch(spark, small_dir, tmp_path):
    settings = replace(FARE_NETWORK, tolerance=0.5, patience=2)
    result_df = fare_network_early_stopping(
        spark, small_dir, out_dir=str(tmp_path), model=settings
    )
    curve = to_pandas(result_df)
    assert curve["epoch"].tolist() == [1, 2, 3] and set(curve["epoch_limit"]) == {200}
    assert (
        curve["is_best"].tolist()
        == (curve.index == curve["holdout_r2"].idxmax()).tolist()
    )

    trips_df = spark.read.parquet(str(tmp_path / "training_trips"))
    holdout_df = PipelineModel.load(str(tmp_path / "model")).transform(
        trips_df.where("held_out")
    )
    metrics = scores(holdout_df, {"y_pred": "fare_amount"}).first()
    assert (
        metrics.r2 == pytest.approx(curve["holdout_r2"].max(), abs=1e-5)
        and metrics.r2 > 0.6
    )
    assert set(curve["train_rows"]) == {
        run_reference_sql("plausible_trips", small_dir)["split"]
        .to_pylist()
        .count("train")
    }
    assert metrics.row_count / curve["train_rows"][0] == pytest.approx(0.1, abs=0.01)


def run_short_training(spark, data_dir: str, out_dir: str | None = None):
    return fare_network_early_stopping(
        spark, data_dir, Study(training_shards=3), out_dir, model=TRIP_NETWORK
    )


def test_interrupted_training_resumes_with_same_learning_curve(
    spark, messy_dir, tmp_path
):
    with stopping_at(
        Folder, "publish_text", lambda folder, name, text: name.endswith("3.json")
    ):
        run_short_training(spark, messy_dir, str(tmp_path))
    checkpoint_mtimes = get_file_mtimes(tmp_path / "epochs")
    resumed_df = run_short_training(spark, messy_dir, str(tmp_path))

    assert (
        checkpoint_mtimes
        and checkpoint_mtimes.items() <= get_file_mtimes(tmp_path / "epochs").items()
    )
    assert_same_rows(resumed_df, run_short_training(spark, messy_dir))


def test_cache_eviction_between_epochs_does_not_change_results(
    spark, messy_dir, monkeypatch
):
    expected_df = run_short_training(spark, messy_dir)
    original_publish = Folder.publish_text
    monkeypatch.setattr(
        Folder,
        "publish_text",
        lambda *args: (spark.catalog.clearCache(), original_publish(*args)),
    )
    assert_same_rows(run_short_training(spark, messy_dir), expected_df)


def test_absolute_loss_approximates_median_after_one_epoch(saddle):
    skewed_df = saddle.selectExpr("a", "if(b > 0.8, 100.0D, 0.0D) AS y")
    models = {
        loss: Network((4,), 1, 0.005, batch_size=16, loss=loss)
        for loss in ("absolute", "squared")
    }
    scored_df = (
        fit_models(skewed_df, Features(("a",)), "y", models, seed=1)
        .pipeline()
        .transform(skewed_df)
    )
    assert scored_df.groupBy().avg(*models).first() == pytest.approx((0, 10), abs=3)


def test_network_extrapolates_beyond_training_label_range(spark, saddle):
    settings = Network((16,), max_epochs=3, learning_rate=0.01, batch_size=32)
    fitted = fit_models(
        saddle.selectExpr("a", "a AS y"),
        Features(("a",)),
        "y",
        {"net": settings},
        seed=1,
    )
    assert (
        fitted.pipeline()
        .transform(create_local_df(spark, [(2.0,)], "a double"))
        .first()
        .net
        > 1.5
    )


def test_only_first_pass_serializes_individual_rows_to_python(saddle, monkeypatch):
    train_df = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(saddle)
    row_counts = []
    original_map = type(train_df).mapInArrow
    monkeypatch.setattr(
        type(train_df),
        "mapInArrow",
        lambda df, *args: row_counts.append(df.count()) or original_map(df, *args),
    )
    NetworkRegressor(Network((8,), max_epochs=3), "x", "y", shards=2).fit(train_df)
    assert row_counts == [8000, 2, 2, 2, 2]


def test_driver_collects_large_network_weights_once_per_pass(saddle, monkeypatch):
    train_df = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(saddle)
    collected = []
    original_collect = type(train_df).collect
    monkeypatch.setattr(
        type(train_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    NetworkRegressor(Network((400, 400), max_epochs=1), "x", "y", shards=6).fit(
        train_df
    )
    assert [len(rows) for rows in collected if "sums" in rows[0]] == [1, 1]

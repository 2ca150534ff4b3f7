"""Test that forecasting jobs preserve all rows, beat the training-mean baseline on holdout data and write reports."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from fareloom.catalog import discover_jobs
from fareloom.ml.evaluation import scores
from fareloom.ml.settings import Boosting, Forest
from fareloom.ml.training import TREE_INPUT, Features, fit_models, training_set
from fareloom.operators.cells import ROUTE_PERIOD
from fareloom.plans import route_forecasts, trip_forecasts, zone_forecasts
from fareloom.plans.features import random_split_cells
from fareloom.session import create_local_df
from tests.light_models import DEEP_NETWORK
from tests.support import run_reference_sql, to_pandas

FORECAST_MODULES = {
    module.__name__ for module in (route_forecasts, trip_forecasts, zone_forecasts)
}
FORECAST_JOBS = [
    name for name, job in discover_jobs().items() if job.__module__ in FORECAST_MODULES
]


def compute_error_ratio(
    actual: pd.Series, predicted: pd.Series, training_mean: float, norm_order: int
) -> float:
    """Return the ratio of model error to training-mean baseline error, using MAE (`norm_order` 1) or RMSE (2)."""
    return np.linalg.norm(actual - predicted, norm_order) / np.linalg.norm(
        actual - training_mean, norm_order
    )


def compute_holdout_error_ratio(
    scored_pdf: pd.DataFrame, prediction_col: str = "y_pred", norm_order: int = 2
) -> float:
    train_pdf = scored_pdf.query("split == 'train'")
    test_pdf = scored_pdf.query("split == 'test'")
    return compute_error_ratio(
        test_pdf["y_true"],
        test_pdf[prediction_col],
        train_pdf["y_true"].mean(),
        norm_order,
    )


def assert_covers(
    scored_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, key_cols, label_col: str
) -> None:
    expected_labels = expected_pdf.set_index(list(key_cols))[label_col].to_dict()
    assert scored_pdf.set_index(list(key_cols))["y_true"].to_dict() == pytest.approx(
        expected_labels
    )
    assert len(scored_pdf) == len(expected_pdf)


@pytest.fixture(scope="module")
def model_trips(small_dir) -> dict[str, pd.DataFrame]:
    return dict(
        list(
            run_reference_sql("plausible_trips", small_dir).to_pandas().groupby("split")
        )
    )


def test_metrics_match_spark_ml_and_r2_is_null_for_constant_label(spark):
    df = create_local_df(
        spark, [(1, 1, 4), (2, 2, 4), (3, 5, 4)], "y double, p double, constant double"
    )
    actual = scores(df, {"p": "y"}).first()
    for metric in ("mae", "mse", "rmse", "r2"):
        evaluator = RegressionEvaluator(
            labelCol="y", predictionCol="p", metricName=metric
        )
        assert actual[metric] == pytest.approx(evaluator.evaluate(df))
    assert scores(df, {"p": "constant"}).first().r2 is None


def test_boosting_completes_hundreds_of_iterations(spark):
    train_df = spark.range(200).selectExpr("id AS x", "double(id div 50) AS y")
    fitted = fit_models(
        train_df, Features(("x",)), "y", {"p": Boosting(300, 0.05, max_depth=1)}, seed=1
    )
    assert fitted.models["p"].getNumTrees == 300
    assert scores(fitted.pipeline().transform(train_df), {"p": "y"}).first().r2 > 0.98


def test_forest_input_one_hot_encodes_ids_with_zeros_for_unseen_id(spark):
    train_df = create_local_df(
        spark,
        [(1.5, 7, 1), (2.5, 9, 2), (3.5, 9, 3)],
        "miles double, zone bigint, y double",
    )
    with training_set(
        train_df, Features(("miles",), one_hot=("zone",)), ["y"], [Forest()], seed=1
    ) as prepared:
        test_df = create_local_df(
            spark, [(1, 7), (2, 8), (3, None)], "miles double, zone bigint"
        )
        vectors = [
            row[TREE_INPUT].toArray().tolist()
            for row in prepared.preparation.steps.transform(test_df).collect()
        ]
    assert sorted(vectors) == [[1, 1, 0], [2, 0, 0], [3, 0, 1]]


def test_infinite_labels_and_features_are_reported(spark, caplog):
    train_df = create_local_df(
        spark,
        [(1, 1), (float("inf"), 2), (3, float("inf")), (4, None)],
        "x double, y double",
    )
    preprocessor = Features(("x",)).fit(train_df, [Forest()], ["y"])
    assert (
        preprocessor.train_rows,
        preprocessor.unlabelled_rows,
        preprocessor.infinite_values,
    ) == (2, 2, {"x": 1})
    assert len(caplog.records) == 2

"""Compare the least-squares jobs with NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from fareloom.ml.least_squares import LeastSquares
from fareloom.operators.moments import compute_correlations
from fareloom.plans.trip_forecasts import trip_fare_linear_fit
from fareloom.plans.zone_forecasts import next_day_zone_forecast, rolling_month_backtest
from fareloom.session import create_local_df
from tests.support import run_reference_sql, to_pandas

LAG_COLUMNS = ["demand_lag_1h", "demand_lag_24h", "demand_lag_168h"]


def fit_min_norm_least_squares(features, labels) -> np.ndarray:
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    coefficients = np.linalg.lstsq(
        features - features.mean(axis=0), labels - labels.mean(), rcond=1e-10
    )[0]
    return np.append(labels.mean() - features.mean(axis=0) @ coefficients, coefficients)


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("size", [1, 2, 3, 500])
def test_collinear_and_constant_features_yield_min_norm_solution(spark, size):
    a, b, noise = np.random.default_rng(size).normal(5, 2, (3, size))
    features = np.column_stack([a, 30 * a, b, a - 2 * b + 7, np.full(size, 0.1)])
    labels = 3 * a - b + noise
    df = create_local_df(
        spark,
        np.column_stack([features, labels]),
        ", ".join(f"{name} double" for name in "abcdey"),
    )
    model = LeastSquares(list("abcde"), "y").fit(df)
    np.testing.assert_allclose(
        list(model.terms.values()),
        fit_min_norm_least_squares(features, labels),
        atol=1e-8,
    )


def test_large_offset_does_not_lose_precision(spark):
    df = spark.range(5000).selectExpr("1e9 + id % 7 AS far", "id % 7 AS near")
    assert [
        row.correlation for row in compute_correlations(df, df.columns).collect()
    ] == pytest.approx([1] * 4)
    assert LeastSquares(["far"], "near").fit(df).terms == pytest.approx(
        {"intercept": -1e9, "far": 1}
    )


def test_fare_coefficients_match_numpy(spark, data_dir):
    train_pdf = (
        run_reference_sql("plausible_trips", data_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    train_pdf = train_pdf.fillna(
        {"passenger_count": train_pdf["passenger_count"].median()}
    )
    actual = to_pandas(trip_fare_linear_fit(spark, data_dir))

    assert actual["term"][0] == "intercept" and set(actual["train_rows"]) == {
        len(train_pdf)
    }
    expected = fit_min_norm_least_squares(
        train_pdf[actual["term"][1:]], train_pdf["fare_amount"]
    )
    np.testing.assert_allclose(actual["coefficient"], expected, atol=1e-9)

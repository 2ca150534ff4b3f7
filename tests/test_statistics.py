import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.operators.moments import compute_correlations
from fareloom.operators.profiling import describe, compute_histograms
from fareloom.operators.quantiles import exact_medians, exact_quantiles
from fareloom.operators.sampling import shuffle_rows
from fareloom.operators.sketches import approx_monthly_distinct_counts
from fareloom.plans import profiles
from fareloom.session import create_local_df
from tests.messy_data import NAN
from tests.support import assert_same_rows, run_reference_sql, to_pandas

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]


def numbers(spark, values):
    return create_local_df(spark, [(value,) for value in values], "x double")


def test_median_interpolates_and_ignores_missing_values(spark):
    assert exact_medians(numbers(spark, [1, 2, 3, 10, None, NAN]), ["x"]) == {"x": 2.5}
    assert exact_medians(numbers(spark, [None, NAN]), ["x"]) == {"x": None}


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.floats(-1e300, 1e300) | st.floats(1, 1.0001), st.integers(1, 4)),
        min_size=1,
    )
)
def test_weighted_quantiles_match_numpy(spark, rows):
    actual = exact_quantiles(
        create_local_df(spark, rows, "x double, n int"),
        ["x"],
        PROBABILITIES,
        weight="n",
    )["x"]
    values = np.repeat(*zip(*rows))
    bounds = [
        np.quantile(values, PROBABILITIES, method=method)
        for method in ("lower", "higher")
    ]
    tolerance = 1e-12 * np.abs(bounds).max(axis=0) + 1e-300
    assert np.all(np.abs(actual - np.quantile(values, PROBABILITIES)) <= tolerance)


def test_multi_pass_quantiles_are_exact_for_tightly_clustered_values(spark):
    values = 1e6 + np.random.default_rng(1).normal(0, 1e-3, 20_001) ** 3
    actual = exact_quantiles(
        numbers(spark, values).repartition(4), ["x"], PROBABILITIES
    )["x"]
    assert actual == np.quantile(values, PROBABILITIES).tolist()


def test_stddev_of_single_value_is_null(spark):
    assert tuple(describe(numbers(spark, [4.0, None]), ["x"]).first()) == (
        "x",
        1,
        4.0,
        None,
        *[4.0] * 5,
    )


def test_histogram_includes_upper_bound_and_centers_constant_values(spark):
    def collect_bins(values, num_bins):
        return [
            tuple(row)[2:]
            for row in compute_histograms(numbers(spark, values), ["x"], num_bins)
            .orderBy("bin")
            .collect()
        ]

    assert collect_bins([0, 1, 2, None, NAN], 2) == [(0, 1, 1), (1, 2, 2)]
    assert collect_bins([3, 3], 2) == [(2.5, 3, 0), (3, 3.5, 2)]


def test_correlations_use_pairwise_complete_observations(spark):
    rows = [
        (1, 2, 0.1, 5),
        (2, 1, 0.1, 5),
        (3, None, 0.1, 5),
        (4, 9, 0.1, None),
        (None, 4, 0.1, 6),
        (7, NAN, 0.1, 5),
    ]
    df = create_local_df(
        spark, rows, "a double, b double, constant double, nearly double"
    )
    actual = to_pandas(compute_correlations(df.repartition(3), df.columns))
    expected = to_pandas(df).corr().sort_index().sort_index(axis=1)
    np.testing.assert_allclose(
        actual.pivot(index="variable_a", columns="variable_b", values="correlation"),
        expected,
    )


def with_all_months_rollup(trips: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(
        [
            trips.assign(pickup_month=trips["tpep_pickup_datetime"].dt.month),
            trips.assign(pickup_month=0),
        ]
    )


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir", "empty_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trips_by_month = dict(
        list(
            with_all_months_rollup(
                run_reference_sql("model_trips", data_dir).to_pandas()
            ).groupby("pickup_month")
        )
    )
    estimates = profiles.approx_trip_quantiles(spark, data_dir).collect()

    assert len(estimates) == len(trips_by_month) * 4 * 3
    for row in estimates:
        values = trips_by_month[row.pickup_month][row.measure]
        probability = row.quartile / 4
        assert row.trip_count == len(values)
        assert (values < row.estimate).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 60_000, numPartitions=1).selectExpr(
        "id", "int(log10(id + 1)) + 1 AS pickup_month"
    )
    expected_df = approx_monthly_distinct_counts(df, {"ids": ["id"]}).drop("rides")
    for input_df in (df.union(df), shuffle_rows(df, 30, seed=1)):
        assert_same_rows(
            approx_monthly_distinct_counts(input_df, {"ids": ["id"]}).drop("rides"),
            expected_df,
        )

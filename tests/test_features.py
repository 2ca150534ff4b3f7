from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from fareloom.catalog import discover_jobs
from fareloom.ml import encoding
from fareloom.ml.encoding import CategoryEncoder
from fareloom.ml.scaling import ColumnScaler, max_abs
from fareloom.ml.settings import Forest, Linear, Network
from fareloom.ml.training import SCALED_INPUT, Features, fit_models
from fareloom.ml.trip_statistics import STATISTICS, TripStatistics
from fareloom.operators.cleaning import TRIP_FEATURES, model_trips
from fareloom.plans.data import TripData
from fareloom.plans.features import ROUTE_FEATURE_NAMES, encode_route_features
from fareloom.session import create_local_df
from tests.messy_data import generate_messy_trips, make_trip, write_messy_tables
from tests.support import assert_same_rows, create_trips_df

FITTED_TABLES = [
    "encode_route_features",
    "scale_route_features",
    "encode_trip_locations",
    "trip_train_stats",
    "standardize_trip_features",
]


def create_words_df(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "word string")


def write_single_split_tables(tmp_path, is_test: bool) -> str:
    trips_with_pickup = [
        record for record in generate_messy_trips() if record["tpep_pickup_datetime"]
    ]
    trips = [
        record
        for record in trips_with_pickup
        if (record["tpep_pickup_datetime"] >= datetime(2024, 11, 1)) == is_test
    ]
    return write_messy_tables(tmp_path, trips=trips)


def test_encoder_orders_by_code_point_and_imputes_null_with_smallest_mode(spark):
    model = CategoryEncoder(["word"]).fit(
        create_words_df(
            spark, "b", "b", "a", "a", "Z", "\U0001f695", "Ａ", None, None, None
        )
    )
    assert model.categories("word") == ["Z", "a", "b", "Ａ", "\U0001f695"]
    encoded_df = model.transform(create_words_df(spark, "b", "unseen", None)).select(
        "word", "word_code"
    )
    assert dict(encoded_df.collect()) == {"b": 2, "unseen": -1, None: 1}


def test_encoder_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 10)
    with pytest.raises(ValueError, match="too many"):
        CategoryEncoder(["id"]).fit(spark.range(11))


def test_one_hot_encodes_unseen_category_as_zeros(spark):
    preprocessor = Features((), one_hot=("word",), scaling="max_abs").fit(
        create_words_df(spark, "b", "a"), [Linear()]
    )
    rows = (
        preprocessor.steps.transform(create_words_df(spark, "a", "b", "q"))
        .orderBy("word")
        .collect()
    )
    assert [row[SCALED_INPUT].toArray().tolist() for row in rows] == [
        [1, 0],
        [0, 1],
        [0, 0],
    ]


def test_scaler_handles_constant_and_all_null_columns(spark):
    schema = "constant double, zero double, empty double"
    train_df = create_local_df(spark, [(0.1, 0.0, None)] * 7, schema)
    test_df = create_local_df(spark, [(1.1, 5.0, 2.0)], schema)

    def fit_and_scale(scaler):
        return scaler.fit(train_df.repartition(3)).transform(test_df).first()[3:]

    assert fit_and_scale(ColumnScaler(train_df.columns)) == (pytest.approx(1), 5, None)
    assert fit_and_scale(ColumnScaler(train_df.columns, max_abs)) == (
        pytest.approx(11),
        5,
        2,
    )


def test_unseen_zone_falls_back_to_trip_weighted_median(spark):
    noon = datetime(2024, 6, 3, 12)
    train_trips = [
        *[make_trip(noon, trip_distance=1.0)] * 3,
        make_trip(noon, trip_distance=9.0, pulocationid=2),
    ]
    model = TripStatistics().fit(model_trips(create_trips_df(spark, train_trips)))
    unseen_row = model.transform(
        model_trips(create_trips_df(spark, [make_trip(noon, pulocationid=3)]))
    ).first()
    assert (unseen_row.avg_distance_zone, unseen_row.trip_count_zone) == (1, 3)


@pytest.mark.parametrize("name", FITTED_TABLES)
def test_holdout_data_does_not_leak_into_training_features(
    spark, messy_dir, tmp_path, name
):
    train_only_df = discover_jobs()[name](
        spark, write_single_split_tables(tmp_path, is_test=False)
    )
    assert_same_rows(
        discover_jobs()[name](spark, messy_dir).filter("split = 'train'"), train_only_df
    )


def test_route_feature_names_match_columns_after_label(spark, messy_dir):
    columns = encode_route_features(spark, messy_dir).columns
    assert tuple(columns[columns.index("label") + 1 :]) == ROUTE_FEATURE_NAMES


def test_pipeline_with_all_stage_types_preserves_predictions_after_reload(
    spark, messy_dir, tmp_path
):
    trips_df = TripData(spark, messy_dir).model_trips
    feature_spec = Features(
        (*TRIP_FEATURES, *STATISTICS),
        incomplete=("passenger_count",),
        ordinal=("store_and_fwd_flag",),
        one_hot=("dolocationid",),
        derived=(TripStatistics(),),
    )
    models = {
        "linear": Linear(),
        "forest": Forest(n_trees=2, max_depth=4),
        "network": Network((8,), max_epochs=1),
    }
    pipeline = fit_models(
        trips_df.filter("split = 'train'"), feature_spec, "fare_amount", models, seed=1
    ).pipeline()
    pipeline.save(str(tmp_path / "model"))

    expected_df = pipeline.transform(trips_df).select(*models)
    assert np.isfinite(expected_df.collect()).all()
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(trips_df).select(*models),
        expected_df,
    )

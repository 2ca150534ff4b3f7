"""Jobs that return dataset splits and encoded or scaled features, for inspection or downstream tools.

All estimators are fitted only on training data from before the study's cutoff.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month

from fareloom.functions.clock import DAY_NAMES, TIME_BANDS
from fareloom.functions.labels import holiday_flag
from fareloom.ml.encoding import CategoryEncoder, one_hot_columns
from fareloom.ml.imputing import MedianImputer
from fareloom.ml.scaling import ColumnScaler, LogLabelScaler, max_abs
from fareloom.ml.trip_statistics import STATISTICS, TripStatistics
from fareloom.operators.cells import ROUTE, ROUTE_PERIOD, with_previous_day_lags
from fareloom.operators.cleaning import TRIP_FEATURES
from fareloom.operators.context import COMMON_FLAGS, CORE_WEATHER, with_weather
from fareloom.operators.sampling import (
    SPLIT_SEED,
    SPLIT_FRACTIONS,
    TRAIN,
    filter_splits,
    random_split,
    temporal_split,
)
from fareloom.plans.data import TripData
from fareloom.sources.schemas import LOCATIONS, PICKUP_TIME
from fareloom.sources.storage import materialize
from fareloom.study import Study

WEEKDAY_COLUMNS = {f"dow_{weekday}": weekday for weekday in range(len(DAY_NAMES))}
BAND_COLUMNS = {
    f"band_{band.lower().replace(' ', '_')}": band for band in sorted(TIME_BANDS)
}
ROUTE_LAGS = ("lag_demand", "lag_fare", "lag_distance")

# Feature columns returned by ``encode_route_features``, in order and excluding the label.
ROUTE_FEATURE_NAMES = (
    *WEEKDAY_COLUMNS,
    *BAND_COLUMNS,
    "pickup_code",
    "dropoff_code",
    "pickup_month",
    *CORE_WEATHER,
    "is_holiday",
    "lag_demand",
)


def date_features() -> dict[str, Column]:
    """Return expressions for the month and one-hot encoded weekday of ``pickup_date``."""
    return {
        **one_hot_columns(F.weekday("pickup_date"), WEEKDAY_COLUMNS),
        "pickup_month": month("pickup_date"),
    }


def period_features() -> dict[str, Column]:
    """Return expressions for the date features and one-hot encoded ``time_of_day``."""
    return date_features() | one_hot_columns(col("time_of_day"), BAND_COLUMNS)


def numeric_flags() -> dict[str, Column]:
    """Return expressions that cast the weather flags to 0 or 1. Days without a report stay null."""
    return {flag: col(flag).cast("double") for flag in COMMON_FLAGS}


def build_route_inputs(data: TripData, aggregates: DataFrame) -> DataFrame:
    """Add lag, weather, holiday and calendar features to route aggregates.

    The intermediate result is materialized so that training passes do not recompute trip cleaning.
    """
    materialized = materialize(
        data.with_day_context(with_previous_day_lags(aggregates)), "route-features"
    )
    return materialized.withColumns(
        {**period_features(), "is_holiday": holiday_flag(col("holiday"))}
    )


def build_wide_route_inputs(data: TripData) -> DataFrame:
    """Materialize the wide route table (see ``build_route_inputs``) and add numeric flags and calendar features."""
    return materialize(data.wide_table, "wide-features").withColumns(
        period_features() | numeric_flags()
    )


def random_split_cells(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    shares: Mapping[str, float] = SPLIT_FRACTIONS,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign route periods to training, validation and test sets with a reproducible random split."""
    ride_counts = TripData(spark, data_dir, study).route_cells.select(
        *ROUTE_PERIOD, "total_ride_count"
    )
    return random_split(ride_counts, ROUTE_PERIOD, shares, seed)


def encode_route_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Encode route periods as the demand model's numeric features, listed in ``ROUTE_FEATURE_NAMES``."""
    data = TripData(spark, data_dir, study)
    dataset = temporal_split(
        build_route_inputs(data, data.route_cells), "pickup_date", study.cutoff
    )
    encoded = (
        CategoryEncoder(ROUTE).fit(filter_splits(dataset, TRAIN)).transform(dataset)
    )
    renames = {
        "total_ride_count": "label",
        "pickup_zone_code": "pickup_code",
        "dropoff_zone_code": "dropoff_code",
    }
    return encoded.withColumnsRenamed(renames).select(
        *ROUTE_PERIOD, "split", "label", *ROUTE_FEATURE_NAMES
    )


def scale_route_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Apply max-abs scaling to route lags and weather, and an invertible log scaling to demand."""
    data = TripData(spark, data_dir, study)
    feature_cols = [*ROUTE_LAGS, *CORE_WEATHER]
    features = with_weather(with_previous_day_lags(data.route_cells), data.weather)
    materialized = materialize(
        features.select(*ROUTE_PERIOD, "total_ride_count", *feature_cols),
        "route-features",
    )
    dataset = temporal_split(materialized, "pickup_date", study.cutoff)
    train = filter_splits(dataset, TRAIN)
    label_scaler = LogLabelScaler("total_ride_count").fit(train)
    scaled = label_scaler.transform(
        ColumnScaler(feature_cols, max_abs).fit(train).transform(dataset)
    )
    restored = label_scaler.restore(col("label_z")).alias("label_restored")
    return scaled.select(
        *ROUTE_PERIOD,
        "split",
        *(f"scaled_{name}" for name in feature_cols),
        "label_z",
        restored,
    )


def encode_trip_locations(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """One-hot encode each model trip's pickup and dropoff zones, returning the nonzero vector indices.

    Missing IDs are imputed with the most frequent training ID; unseen IDs have no index.
    """
    trips = TripData(spark, data_dir, study).model_trips.select(
        PICKUP_TIME, *LOCATIONS, "split"
    )
    encoder = CategoryEncoder(LOCATIONS).fit(filter_splits(trips, TRAIN))
    indices, vector_size = encoder.one_hot_slots()
    return encoder.transform(trips).select(
        *trips.columns,
        indices["pulocationid"].alias("pickup_slot"),
        indices["dolocationid"].alias("dropoff_slot"),
        lit(vector_size).alias("width"),
    )


def trip_train_stats(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each model trip with the training-set statistics for its zone, hour and day part."""
    trips = TripData(spark, data_dir, study).model_trips
    enriched = TripStatistics().fit(filter_splits(trips, TRAIN)).transform(trips)
    return enriched.select(PICKUP_TIME, "pulocationid", "split", *STATISTICS)


def standardize_trip_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Impute and standardize the eight trip features, matching the linear model and neural network inputs."""
    trips = TripData(spark, data_dir, study).model_trips
    pipeline = Pipeline(
        stages=[
            MedianImputer(["passenger_count"]),
            ColumnScaler(TRIP_FEATURES, prefix="z_"),
        ]
    )
    standardized = pipeline.fit(filter_splits(trips, TRAIN)).transform(trips)
    return standardized.select(
        PICKUP_TIME, "split", *(f"z_{name}" for name in TRIP_FEATURES)
    )

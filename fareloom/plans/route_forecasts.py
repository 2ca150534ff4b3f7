"""Jobs that forecast ride count and mean fare per route and period.

Route aggregates are split randomly into training, validation and test sets. Each job returns every row with its
predictions, and writes metrics, residuals and test predictions to its output directory.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, stddev_pop

from fareloom.functions.labels import route_label
from fareloom.ml.base import TooFewRowsError
from fareloom.ml.evaluation import error_metrics, scores
from fareloom.ml.network import NetworkRegressor
from fareloom.ml.scaling import LogLabelScaler
from fareloom.ml.settings import Boosting, Forest, Linear, Network, Regressor
from fareloom.ml.training import SCALED_INPUT, Features, fit_models
from fareloom.operators.cells import (
    ROUTE,
    ROUTE_PERIOD,
    aggregate_trip_totals,
    with_previous_day_lags,
)
from fareloom.operators.context import COMMON_FLAGS, CORE_WEATHER
from fareloom.operators.joins import join_lookup
from fareloom.operators.profiling import stack_statistics
from fareloom.operators.sampling import (
    SPLIT_SEED,
    TEST,
    TRAIN,
    VALIDATION,
    filter_splits,
    temporal_split,
)
from fareloom.operators.zones import filter_named_routes
from fareloom.plans.data import WIDE_WEATHER, TripData
from fareloom.plans.features import (
    BAND_COLUMNS,
    ROUTE_LAGS,
    WEEKDAY_COLUMNS,
    date_features,
    numeric_flags,
    build_route_inputs,
    build_wide_route_inputs,
)
from fareloom.plans.forecasting import (
    ACTUAL,
    PREDICTED,
    empty_if_no_training_data,
    publish_forecast,
    publish_predictions,
)
from fareloom.sources.output import OutputFolder
from fareloom.sources.storage import materialize
from fareloom.study import Study

PREVIOUS_DAY_BASELINE = "pred_yesterday"

DEMAND_FOREST = Forest(n_trees=75, max_depth=25, min_leaf=2)
DEMAND_BOOSTING = Boosting(n_trees=1000, learning_rate=0.01, min_leaf=20)
DEMAND_MODELS = {
    "pred_forest": DEMAND_FOREST,
    "pred_network": Network(max_epochs=800, tolerance=0.1),
    PREDICTED: DEMAND_BOOSTING,
}
FARE_MODELS = {
    "pred_linear": Linear(),
    "pred_network": Network(max_epochs=600, stop_on="holdout"),
    PREDICTED: Boosting(n_trees=700, learning_rate=0.01, min_leaf=20),
}
DEEP_BOOSTING = Boosting(n_trees=200, learning_rate=0.01, max_depth=18, min_gain=2)
WIDE_NETWORK = Network(max_epochs=2000, tolerance=0.1)
DEEP_NETWORK = Network(
    hidden=(256, 128, 128, 128, 128, 128, 64),
    max_epochs=10,
    learning_rate=0.00075,
    batch_size=256,
    l2=0.0,
    loss="absolute",
    stop_on=None,
)


@dataclass(frozen=True)
class RouteTask:
    """A regression task on route aggregates, defined by a label column and its features.

    Attributes:
        kept: Input columns passed through to the prediction output.
        top_features: Number of features in the feature importance report; None for all.
    """

    label: str
    features: Features
    kept: tuple[str, ...] = ROUTE_PERIOD
    top_features: int | None = 20

    def run(
        self,
        data: TripData,
        df: DataFrame,
        models: Mapping[str, Regressor],
        out: OutputFolder,
        seed: int,
        save_model: bool = False,
    ) -> DataFrame:
        """Split the data, fit the models on the training set, then score and publish all splits."""
        dataset = data.split_cells(df, ROUTE_PERIOD, seed).withColumn(
            ACTUAL, col(self.label).cast("double")
        )
        fitted = fit_models(
            filter_splits(dataset, TRAIN),
            self.features,
            ACTUAL,
            models,
            seed,
            data.study.training_shards,
        )
        return publish_forecast(
            out,
            fitted,
            dataset,
            self.kept,
            top_features=self.top_features,
            save_model=save_model,
        )


_CALENDAR_FEATURES = (*WEEKDAY_COLUMNS, *BAND_COLUMNS, "pickup_month")
_DAY_CONTEXT_FEATURES = (*_CALENDAR_FEATURES, *CORE_WEATHER, "is_holiday")


def _wide_features(flags: tuple[str, ...]) -> Features:
    weather_cols = (*WIDE_WEATHER, *flags)
    categorical_cols = ("pickup_zone", "route", "holiday")
    return Features(
        (*_CALENDAR_FEATURES, *weather_cols, "lag_demand"),
        weather_cols,
        ordinal=categorical_cols,
    )


DEMAND_TASK = RouteTask(
    "total_ride_count",
    Features((*_DAY_CONTEXT_FEATURES, "lag_demand"), CORE_WEATHER, ordinal=ROUTE),
)
BUSY_DEMAND_TASK = replace(DEMAND_TASK, kept=(*ROUTE_PERIOD, "min_rides", "lag_demand"))
FARE_TASK = RouteTask(
    "avg_fare_amount",
    Features(
        (*_DAY_CONTEXT_FEATURES, *ROUTE_LAGS),
        CORE_WEATHER,
        ordinal=ROUTE,
        scaling="max_abs",
    ),
)
WIDE_DEMAND_TASK = RouteTask(
    "total_ride_count", _wide_features(("fog", "low_vis", "thunder")), top_features=None
)
WIDE_DEMAND_ALL_FLAGS_TASK = RouteTask(
    "total_ride_count", _wide_features(COMMON_FLAGS), top_features=None
)
VENDOR_FEATURES = Features(
    numbers=(*WEEKDAY_COLUMNS, "pickup_month", *WIDE_WEATHER, *COMMON_FLAGS),
    incomplete=(*WIDE_WEATHER, *COMMON_FLAGS),
    ordinal=("route", "holiday"),
    one_hot=("vendor_name", *ROUTE),
)

_CELL_KEY_SCHEMA = (
    "pickup_date date, time_of_day string, pickup_zone string, dropoff_zone string"
)
_PREDICTION_SCHEMA = "split string, y_true double, y_pred double"


@empty_if_no_training_data(
    f"{_CELL_KEY_SCHEMA}, split string, y_true double, pred_forest double, pred_network double, y_pred double"
)
def route_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    models: Mapping[str, Regressor] = DEMAND_MODELS,
) -> DataFrame:
    """Forecast rides per route period from raw trips, using a random forest, neural network and boosted trees."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "route_demand_forecast")
    return DEMAND_TASK.run(
        data, build_route_inputs(data, data.route_cells), models, out, seed
    )


@empty_if_no_training_data(
    f"{_CELL_KEY_SCHEMA}, split string, y_true double, pred_linear double, pred_network double, y_pred double"
)
def route_fare_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    models: Mapping[str, Regressor] = FARE_MODELS,
) -> DataFrame:
    """Forecast mean fare per route period from raw trips, using a linear model, neural network and boosted trees."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "route_fare_forecast")
    return FARE_TASK.run(
        data, build_route_inputs(data, data.route_cells), models, out, seed
    )


@empty_if_no_training_data(
    f"{_CELL_KEY_SCHEMA}, min_rides bigint, lag_demand bigint, {_PREDICTION_SCHEMA}"
)
def busy_route_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    model: Regressor = DEMAND_BOOSTING,
    min_rides: int = 80,
    min_cells: int = 1000,
) -> DataFrame:
    """Forecast demand for high-volume route periods only, where forecast errors cost the most.

    ``min_rides`` is lowered as needed to keep ``min_cells`` rows. Lags are computed before filtering.
    """
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "busy_route_demand_forecast")
    dataset = build_route_inputs(data, data.route_cells)
    top_counts = (
        dataset.select("total_ride_count")
        .orderBy(desc("total_ride_count"))
        .limit(min_cells)
    )
    row_count, min_top_count = top_counts.agg(
        count("*"), F.min("total_ride_count")
    ).first()
    threshold = min(min_rides, min_top_count) if row_count == min_cells else 1
    high_volume = dataset.withColumn("min_rides", lit(threshold).cast("long")).filter(
        "total_ride_count >= min_rides"
    )
    return BUSY_DEMAND_TASK.run(data, high_volume, {PREDICTED: model}, out, seed)


@empty_if_no_training_data(f"{_CELL_KEY_SCHEMA}, {_PREDICTION_SCHEMA}")
def wide_demand_forest(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    model: Regressor = DEMAND_FOREST,
) -> DataFrame:
    """Forecast demand on the wide route table with a random forest, saved with its encoders as ``model``."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "wide_demand_forest")
    return WIDE_DEMAND_TASK.run(
        data,
        build_wide_route_inputs(data),
        {PREDICTED: model},
        out,
        seed,
        save_model=True,
    )


@empty_if_no_training_data(f"{_CELL_KEY_SCHEMA}, {_PREDICTION_SCHEMA}")
def wide_demand_deep_boosting(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    model: Regressor = DEEP_BOOSTING,
) -> DataFrame:
    """Forecast demand on the wide route table with deep boosted trees."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "wide_demand_deep_boosting")
    return WIDE_DEMAND_TASK.run(
        data, build_wide_route_inputs(data), {PREDICTED: model}, out, seed
    )


@empty_if_no_training_data(f"{_CELL_KEY_SCHEMA}, {_PREDICTION_SCHEMA}")
def wide_demand_leaf_boosting(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    model: Regressor = DEMAND_BOOSTING,
) -> DataFrame:
    """Forecast demand on the wide route table with many small boosted trees, using all weather flags."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "wide_demand_leaf_boosting")
    return WIDE_DEMAND_ALL_FLAGS_TASK.run(
        data, build_wide_route_inputs(data), {PREDICTED: model}, out, seed
    )


@empty_if_no_training_data(f"{_CELL_KEY_SCHEMA}, {_PREDICTION_SCHEMA}")
def wide_demand_network(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    model: Regressor = WIDE_NETWORK,
) -> DataFrame:
    """Forecast demand on the wide route table with a neural network, using all weather flags."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "wide_demand_network")
    return WIDE_DEMAND_ALL_FLAGS_TASK.run(
        data, build_wide_route_inputs(data), {PREDICTED: model}, out, seed
    )


@empty_if_no_training_data(
    f"pickup_date date, pickup_zone string, dropoff_zone string, vendor_name string, {_PREDICTION_SCHEMA}"
)
def vendor_demand_deep_network(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    model: Network = DEEP_NETWORK,
) -> DataFrame:
    """Forecast daily rides per route and vendor with a deep neural network trained on log-scaled labels.

    Also reports the range of the scaled training label and the validation error per epoch.
    """
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "vendor_demand_deep_network")
    keys = ["pickup_date", *ROUTE, "vendor_name"]
    trips = join_lookup(
        filter_named_routes(data.wide_trips),
        data.table("providers"),
        "vendorid",
        "inner",
    )
    counts = aggregate_trip_totals(trips, keys).select(
        *keys, col("total_ride_count").cast("double").alias(ACTUAL)
    )
    dataset = materialize(
        data.split_cells(data.with_wide_context(counts), keys, seed), "vendor-cells"
    )
    dataset = dataset.withColumns(
        {**date_features(), **numeric_flags(), "route": route_label(*ROUTE)}
    )

    train = filter_splits(dataset, TRAIN)
    label_scaler = LogLabelScaler(ACTUAL).fit(train)
    prepared = VENDOR_FEATURES.fit(train, [model]).steps.transform(
        label_scaler.transform(dataset)
    )
    estimator = NetworkRegressor(
        model,
        SCALED_INPUT,
        "label_z",
        seed=seed,
        holdout="validates",
        shards=study.training_shards,
    )
    network = estimator.fit(
        filter_splits(prepared, TRAIN, VALIDATION).withColumn(
            "validates", col("split") == VALIDATION
        )
    )

    predicted_rides = label_scaler.restore(col("prediction")).alias(PREDICTED)
    scored = network.transform(prepared).select(*keys, "split", ACTUAL, predicted_rides)
    label_stats = label_scaler.transform(train).agg(
        F.min("label_z").alias("min_value"),
        F.max("label_z").alias("max_value"),
        stddev_pop("label_z").alias("std"),
    )
    reports = {
        "scaled_label": label_stats,
        "learning_curve": network.learning_curve(spark),
    }
    return publish_predictions(out, scored, [PREDICTED], reports)


def route_demand_future_test(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = SPLIT_SEED,
    model: Regressor = DEMAND_BOOSTING,
) -> DataFrame:
    """Backtest the route demand model against the previous-day baseline, using a temporal split at the cutoff.

    Returns the test rows, with a null ``y_pred`` if there is no training data. Writes a ``splits`` report with each
    split's row count and date range, and a ``metrics`` report that evaluates both forecasts on the same rows.
    """
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "route_demand_future_test")
    dataset = temporal_split(
        build_route_inputs(data, data.route_cells), "pickup_date", study.cutoff
    ).withColumns(
        {
            ACTUAL: col(DEMAND_TASK.label).cast("double"),
            PREVIOUS_DAY_BASELINE: col("lag_demand").cast("double"),
        }
    )
    test = filter_splits(dataset, TEST)
    try:
        train = filter_splits(dataset, TRAIN)
        fitted = fit_models(
            train,
            DEMAND_TASK.features,
            ACTUAL,
            {PREDICTED: model},
            seed,
            study.training_shards,
        )
        scored, train_count = (
            fitted.pipeline().transform(test),
            fitted.preparation.train_rows,
        )
    except TooFewRowsError:
        scored, train_count = test.withColumn(PREDICTED, lit(None).cast("double")), 0

    count_col = lit(train_count).cast("long").alias("train_cells")
    predictions = out.write_table(
        "predictions",
        scored.select(
            *ROUTE_PERIOD, count_col, ACTUAL, PREVIOUS_DAY_BASELINE, PREDICTED
        ),
    )
    split_stats = dataset.groupBy("split").agg(
        count("*").alias("cell_count"),
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    )
    out.write_reports(
        {
            "splits": split_stats,
            "metrics": scores(
                predictions, {PREDICTED: ACTUAL, PREVIOUS_DAY_BASELINE: ACTUAL}
            ),
        }
    )
    return predictions


def lag_baseline_metrics(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute previous-day baseline error metrics for route demand and fare, to benchmark trained models."""
    dataset = temporal_split(
        with_previous_day_lags(TripData(spark, data_dir, study).route_cells),
        "pickup_date",
        study.cutoff,
    )
    baselines = {
        "demand": ("total_ride_count", "lag_demand"),
        "fare": ("avg_fare_amount", "lag_fare"),
    }
    metrics = {
        target: {"cell_count": count("*"), **error_metrics(*cols)}
        for target, cols in baselines.items()
    }
    return stack_statistics(dataset, metrics, "target", ["split"]).select(
        "target", "split", *metrics["demand"]
    )

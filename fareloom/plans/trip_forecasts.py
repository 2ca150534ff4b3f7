"""Trip-level fare and revenue prediction.

Models are trained on all trips before the cutoff and tested on the rest. Raw trips are cleaned once
and materialized as a narrow table that every training and scoring pass reuses.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rand

from fareloom.ml.base import TooFewRowsError
from fareloom.ml.comparison import LEADERBOARD_SCHEMA, ModelComparison
from fareloom.ml.evaluation import scores
from fareloom.ml.forest import ForestSpec
from fareloom.ml.imputing import MedianImputer
from fareloom.ml.least_squares import LeastSquares
from fareloom.ml.network import NetworkRegressor
from fareloom.ml.settings import Forest, Linear, Network, Regressor
from fareloom.ml.training import (
    SCALED_INPUT,
    Features,
    FittedModels,
    fit_models,
    training_set,
)
from fareloom.ml.trip_statistics import STATISTICS, TripStatistics
from fareloom.ml.tuning import TRIALS_SCHEMA, ForestSearch, tune_forest
from fareloom.operators import cleaning
from fareloom.operators.cleaning import TRIP_FEATURES, TripLimits
from fareloom.operators.sampling import TEST, TRAIN, filter_splits
from fareloom.plans.data import TripData
from fareloom.plans.forecasting import ACTUAL, PREDICTED, empty_if_no_training_data
from fareloom.session import run_concurrently, create_local_df
from fareloom.sources.output import OutputFolder
from fareloom.sources.schemas import LOCATIONS, PICKUP_TIME
from fareloom.sources.storage import materialize
from fareloom.sources.trip_files import LINE_KEY, accepted_trips, parse_lines
from fareloom.sources.text_lines import steady_scans
from fareloom.study import Study

TARGETS = FARE, REVENUE = "fare_amount", "total_amount"

_NUMERIC_FEATURES = tuple(name for name in TRIP_FEATURES if name != "time_of_day_code")
_CALENDAR_FEATURES = (
    "pickup_hour",
    "pickup_dayofweek",
    "pickup_month",
    "is_weekend",
    "time_of_day_code",
)
_NULLABLE_FEATURES = ("passenger_count",)
BASIC_FEATURES = Features(TRIP_FEATURES, _NULLABLE_FEATURES)
CONTEXT_FEATURES = Features(
    (*TRIP_FEATURES, *STATISTICS),
    _NULLABLE_FEATURES,
    derived=(TripStatistics(fallback=0.0),),
)
LOCATION_FEATURES = Features(_NUMERIC_FEATURES, _NULLABLE_FEATURES, one_hot=LOCATIONS)
FEATURE_GROUPS = {
    "trip": ("trip_distance", "trip_duration_minutes", "passenger_count"),
    "time": (*_CALENDAR_FEATURES, "avg_fare_time_train"),
    "location": ("avg_distance_zone", "trip_count_zone"),
}

FARE_FOREST = Forest(n_trees=100, max_depth=12)
FARE_NETWORK = Network(hidden=(64, 32), l2=0.001, stop_on="holdout")
CANDIDATE_MODELS = {
    "Linear Regression": Linear(),
    "Random Forest": FARE_FOREST,
    "Neural Network": FARE_NETWORK,
}
LOCATION_MODELS = {
    "pred_linear": Linear(),
    "pred_forest": Forest(n_trees=100),
    "pred_network": Network((64, 32)),
}

_TRIP_KEY_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint"
)
_ABLATION_SCHEMA = (
    "target string, left_out string, train_rows bigint, test_rows bigint, "
    "mae double, rmse double, r2 double, rmse_increase double"
)
_COEFFICIENTS_SCHEMA = "term string, coefficient double, train_rows bigint"


def _materialize_train_test(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the trips in one scan of the raw records and return the train and test splits."""
    trips_df = materialize(
        trips.select(PICKUP_TIME, *LOCATIONS, *TRIP_FEATURES, FARE, REVENUE, "split"),
        "model-trips",
    )
    return filter_splits(trips_df, TRAIN), filter_splits(trips_df, TEST)


def _materialize_predictions(fitted: FittedModels, test_df: DataFrame) -> DataFrame:
    """Score the test trips with every model and materialize the result to avoid recomputation."""
    scored_df = fitted.pipeline().transform(test_df)
    return materialize(
        scored_df.select(PICKUP_TIME, *LOCATIONS, FARE, REVENUE, *fitted.models),
        "trip-predictions",
    )


@empty_if_no_training_data(LEADERBOARD_SCHEMA)
def trip_model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    models: Mapping[str, Regressor] = CANDIDATE_MODELS,
) -> DataFrame:
    """Train linear, random forest and neural network models for fare and revenue, and rank them by test error.

    The best model for each target is saved as ``<target>_model``, and its predictions as ``<target>_predictions``.
    """
    train_df, test_df = _materialize_train_test(
        TripData(spark, data_dir, study).model_trips
    )
    comparison = ModelComparison(TARGETS, models)
    with training_set(
        train_df,
        CONTEXT_FEATURES,
        TARGETS,
        models.values(),
        seed,
        study.training_shards,
    ) as train_set:
        candidates = comparison.fit(train_set, seed)
    scored_df = _materialize_predictions(candidates, test_df)
    ranking = comparison.rank(scored_df)

    out = OutputFolder.for_job(spark, out_dir, "trip_model_leaderboard")
    write_tasks = []
    for target, best_col in ranking.winners.items():
        predictions_df = scored_df.selectExpr(
            PICKUP_TIME,
            *LOCATIONS,
            f"{target} AS {ACTUAL}",
            f"{best_col} AS {PREDICTED}",
        )
        write_tasks.append(
            partial(out.write_table, f"{target}_predictions", predictions_df)
        )
        write_tasks.append(
            partial(
                out.save_model,
                f"{target}_model",
                candidates.single(best_col, PREDICTED),
            )
        )
    run_concurrently(spark, write_tasks)
    return ranking.leaderboard


@empty_if_no_training_data(TRIALS_SCHEMA)
def revenue_forest_tuning(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    search: ForestSearch = ForestSearch(),
) -> DataFrame:
    """Tune the revenue forest with cross-validated random search and save the refitted best model as ``model``."""
    train_df, test_df = _materialize_train_test(
        TripData(spark, data_dir, study).model_trips
    )
    with training_set(
        train_df, CONTEXT_FEATURES, [REVENUE], [Forest()], seed, study.training_shards
    ) as train_set:
        tuned = tune_forest(train_set, REVENUE, PREDICTED, search, seed)
    out = OutputFolder.for_job(spark, out_dir, "revenue_forest_tuning")
    save_task = partial(out.save_model, "model", tuned.best.pipeline())
    trials_df, _ = run_concurrently(
        spark,
        [partial(tuned.report, tuned.best.pipeline().transform(test_df)), save_task],
    )
    return trials_df


@empty_if_no_training_data(
    f"{_TRIP_KEY_SCHEMA}, actual_fare double, actual_revenue double, predicted_fare double, predicted_revenue double"
)
def trip_fare_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    models: Mapping[str, Regressor] = CANDIDATE_MODELS,
    search: ForestSearch = ForestSearch(),
) -> DataFrame:
    """Predict each test trip's fare with the best fare model and its revenue with a tuned random forest.

    Writes the ``leaderboard`` for both targets and the ``tuning`` trials, followed by the ``predictions``.
    """
    train_df, test_df = _materialize_train_test(
        TripData(spark, data_dir, study).model_trips
    )
    comparison = ModelComparison(TARGETS, models)
    regressors = [*models.values(), Forest()]
    with training_set(
        train_df, CONTEXT_FEATURES, TARGETS, regressors, seed, study.training_shards
    ) as train_set:
        tuning_task = partial(
            tune_forest, train_set, REVENUE, "predicted_revenue", search, seed
        )
        candidates, tuned = run_concurrently(
            spark, [partial(comparison.fit, train_set, seed), tuning_task]
        )
    scored_df = _materialize_predictions(
        FittedModels(
            candidates.preparation, {**candidates.models, **tuned.best.models}
        ),
        test_df,
    )
    ranking, trials_df = run_concurrently(
        spark, [partial(comparison.rank, scored_df), partial(tuned.report, scored_df)]
    )

    predictions_df = scored_df.select(
        PICKUP_TIME,
        *LOCATIONS,
        col(FARE).alias("actual_fare"),
        col(REVENUE).alias("actual_revenue"),
        col(ranking.winners[FARE]).alias("predicted_fare"),
        "predicted_revenue",
    )
    out = OutputFolder.for_job(spark, out_dir, "trip_fare_revenue_forecast")
    out.write_reports({"leaderboard": ranking.leaderboard, "tuning": trials_df})
    out.write_csv("predictions", predictions_df)
    return predictions_df


def expected_zone_revenue(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    models: Mapping[str, Regressor] = CANDIDATE_MODELS,
    search: ForestSearch = ForestSearch(),
) -> DataFrame:
    """Compare actual and predicted daily fare and revenue totals by pickup zone over the test period.

    A positive gap means the actual amount exceeded the prediction. Null and unknown zone IDs form separate groups.
    """
    predictions_df = trip_fare_revenue_forecast(
        spark, data_dir, study, out_dir, seed, models, search
    )
    measures = ("fare", "revenue")
    daily_df = predictions_df.groupBy(
        col(PICKUP_TIME).cast("date").alias("pickup_date"), "pulocationid"
    ).agg(
        count("*").alias("trip_count"),
        *(F.sum(f"actual_{name}").alias(f"actual_{name}") for name in measures),
        *(F.sum(f"predicted_{name}").alias(f"expected_{name}") for name in measures),
    )
    return daily_df.withColumns(
        {
            f"{name}_gap": col(f"actual_{name}") - col(f"expected_{name}")
            for name in measures
        }
    )


@empty_if_no_training_data(_ABLATION_SCHEMA)
def revenue_feature_groups(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    seed: int = 42,
    model: Forest = FARE_FOREST,
) -> DataFrame:
    """Run an ablation study on the trip, time and location feature groups and report the increase in test error.

    For both fare and revenue, fits a baseline forest on all features ('none' left out) and one per excluded group.
    """
    train_df, test_df = _materialize_train_test(
        TripData(spark, data_dir, study).model_trips
    )
    if test_df.isEmpty():
        raise TooFewRowsError("there are no test trips to compare the forests on")
    exclusions = {"none": (), **FEATURE_GROUPS}
    ablations = {
        f"{target}_without_{group}": (target, group)
        for target in TARGETS
        for group in exclusions
    }
    with training_set(
        train_df, CONTEXT_FEATURES, TARGETS, [model], seed, study.training_shards
    ) as train_set:
        specs = [
            ForestSpec(model, target, column, exclusions[group])
            for column, (target, group) in ablations.items()
        ]
        fitted = train_set.fit_forests(specs, seed)

    metrics_df = scores(
        fitted.pipeline().transform(test_df),
        {column: target for column, (target, _) in ablations.items()},
    )
    results = {ablations[result.model]: result for result in metrics_df.collect()}
    rows = []
    for (target, group), result in results.items():
        row_counts = (fitted.preparation.train_rows, result.row_count)
        rmse_increase = result.rmse - results[target, "none"].rmse
        rows.append(
            (
                target,
                group,
                *row_counts,
                result.mae,
                result.rmse,
                result.r2,
                rmse_increase,
            )
        )
    return create_local_df(spark, rows, _ABLATION_SCHEMA)


@empty_if_no_training_data(
    f"{_TRIP_KEY_SCHEMA}, y_true double, pred_linear double, pred_forest double, pred_network double"
)
def trip_fare_location_models(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    models: Mapping[str, Regressor] = LOCATION_MODELS,
) -> DataFrame:
    """Predict test trip fares with linear, random forest and neural network models, one-hot encoding both zones."""
    splits = _materialize_train_test(
        TripData(spark, data_dir, study).trips_within(TripLimits(total=None))
    )
    train_df, test_df = (df.withColumnRenamed(FARE, ACTUAL) for df in splits)
    fitted = fit_models(
        train_df, LOCATION_FEATURES, ACTUAL, models, seed, study.training_shards
    )
    scored_df = fitted.pipeline().transform(test_df)

    out = OutputFolder.for_job(spark, out_dir, "trip_fare_location_models")
    predictions_df = out.write_table(
        "predictions", scored_df.select(PICKUP_TIME, *LOCATIONS, ACTUAL, *models)
    )
    out.write_csv("metrics", scores(predictions_df, dict.fromkeys(models, ACTUAL)))
    return predictions_df


@empty_if_no_training_data(_COEFFICIENTS_SCHEMA)
def trip_fare_linear_fit(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Fit a least-squares fare model on all training trips and return its unstandardized coefficients."""
    train_df = filter_splits(TripData(spark, data_dir, study).model_trips, TRAIN)
    imputed_df = (
        MedianImputer(_NULLABLE_FEATURES, fallback=0.0)
        .fit(train_df)
        .transform(train_df)
    )
    model = LeastSquares(_NUMERIC_FEATURES, FARE).fit(imputed_df)
    return create_local_df(
        spark,
        [(*term, model.train_rows) for term in model.terms.items()],
        _COEFFICIENTS_SCHEMA,
    )


@empty_if_no_training_data(
    "epoch int, epoch_limit int, train_rows bigint, train_mse double, holdout_r2 double, is_best boolean"
)
def fare_network_early_stopping(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    model: Network = FARE_NETWORK,
) -> DataFrame:
    """Train the fare neural network, save its best epoch as ``model`` and return the learning curve.

    The training trips, holdout assignment and each completed epoch are checkpointed to the output
    directory, so an interrupted run resumes when rerun with the same directory.
    """
    out = OutputFolder.for_job(spark, out_dir, "fare_network_early_stopping")
    out.reserve_for(data_dir, study, seed, model.hidden, model.holdout_share)
    trips_df = filter_splits(TripData(spark, data_dir, study).model_trips, TRAIN)
    is_holdout = (rand(seed) < model.holdout_share).alias("held_out")
    train_df = out.stage(
        "training_trips", lambda: trips_df.select(*TRIP_FEATURES, FARE, is_holdout)
    )

    preprocessing = BASIC_FEATURES.fit(train_df, [model])
    estimator = NetworkRegressor(
        model,
        SCALED_INPUT,
        FARE,
        PREDICTED,
        seed,
        holdout="held_out",
        progress=out,
        shards=study.training_shards,
    )
    network = estimator.fit(preprocessing.steps.transform(train_df))
    out.save_model(
        "model", FittedModels(preprocessing, {PREDICTED: network}).pipeline()
    )
    return network.learning_curve(spark).select(
        "epoch",
        lit(model.max_epochs).alias("epoch_limit"),
        lit(preprocessing.train_rows).cast("long").alias("train_rows"),
        "train_mse",
        "holdout_r2",
        "is_best",
    )


def train_fare_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    study: Study = Study(),
    seed: int = 42,
    model: Regressor = FARE_FOREST,
) -> None:
    """Fit a fare model on the training trips and save it with its imputation values for ``score_lines``."""
    train_df, _ = _materialize_train_test(TripData(spark, data_dir, study).model_trips)
    fitted = fit_models(
        train_df, BASIC_FEATURES, FARE, {PREDICTED: model}, seed, study.training_shards
    )
    OutputFolder(spark, model_dir).save_model("model", fitted.pipeline())


def score_lines(lines: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Parse and clean raw CSV lines, score them with a saved model and write the predictions with their line keys."""
    spark = lines.sparkSession
    trips_df = cleaning.model_trips(accepted_trips(parse_lines(lines)))
    scored_df = OutputFolder(spark, model_dir).load_model("model").transform(trips_df)
    predictions_df = scored_df.select(*LINE_KEY, col(FARE).alias(ACTUAL), PREDICTED)
    return OutputFolder(spark, out_dir).write_table("predictions", predictions_df)


@empty_if_no_training_data(
    "file_name string, line_no bigint, y_true double, y_pred double"
)
def score_trip_files(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    model: Regressor = FARE_FOREST,
    csv_dir: str | None = None,
) -> DataFrame:
    """Train and save a fare model on the trip table, then load it to score incoming CSV files."""
    job_dir = OutputFolder.for_job(spark, out_dir, "score_trip_files").root
    train_fare_model(spark, data_dir, job_dir, study, seed, model)
    with steady_scans(spark):
        return score_lines(
            TripData(spark, data_dir).delivered_lines(csv_dir), job_dir, job_dir
        )

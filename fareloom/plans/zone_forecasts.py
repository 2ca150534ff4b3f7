"""Hourly demand and mean fare forecasts by zone. Models are trained on data before the cutoff and tested on the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, mode

from fareloom.functions.clock import is_in_year
from fareloom.ml import autoregression
from fareloom.ml.evaluation import error_metrics, importance_table
from fareloom.ml.settings import Boosting, Regressor
from fareloom.ml.training import Features, FittedModels, fit_models
from fareloom.operators.cells import DEMAND_LAGS, HOUR_SLOT, ZONE_HOUR, zone_hours
from fareloom.operators.profiling import audit_amounts
from fareloom.operators.sampling import TEST, TRAIN, filter_splits, temporal_split
from fareloom.plans.data import TripData
from fareloom.plans.forecasting import (
    ACTUAL,
    PREDICTED,
    empty_if_no_training_data,
    publish_forecast,
)
from fareloom.plans.profiles import AMOUNT_COLUMNS
from fareloom.plans.zone_series import HOURLY_DEMAND_COLUMNS
from fareloom.reports.zone_hours import CALENDAR_PARTS, summarize_splits
from fareloom.sources.output import OutputFolder
from fareloom.sources.storage import materialize
from fareloom.study import Study

HOURLY_BOOSTING = Boosting(n_trees=300, learning_rate=0.05)
DEMAND_FEATURES = Features((*CALENDAR_PARTS, "pulocationid", *DEMAND_LAGS))
FARE_FEATURES = Features(
    (*CALENDAR_PARTS, "pulocationid", "demand_lag_1h", "avg_fare_lag_24h")
)

_PREDICTION_SCHEMA = "pickup_hour timestamp_ntz, pulocationid bigint, split string, y_true double, y_pred double"


def _examples(history_df: DataFrame, label: str, study: Study) -> DataFrame:
    split_df = temporal_split(
        materialize(history_df, "zone-hours"), "pickup_hour", study.cutoff
    )
    return split_df.withColumn(ACTUAL, col(label).cast("double"))


def _fit_demand_model(
    data: TripData, model: Regressor, seed: int
) -> tuple[DataFrame, FittedModels]:
    features_df = _examples(
        data.demand_history.select(*HOURLY_DEMAND_COLUMNS), "demand", data.study
    )
    train_df = filter_splits(features_df, TRAIN)
    return features_df, fit_models(
        train_df,
        DEMAND_FEATURES,
        ACTUAL,
        {PREDICTED: model},
        seed,
        data.study.training_shards,
    )


def zone_test_series(predictions_df: DataFrame, zone: int | None = None) -> DataFrame:
    """Return one zone's actual and predicted test values in time order, defaulting to the zone with the most hours."""
    test_df = filter_splits(predictions_df, TEST)
    zone_id = (
        test_df.agg(mode("pulocationid", deterministic=True)).scalar()
        if zone is None
        else zone
    )
    return (
        test_df.filter(col("pulocationid") == zone_id)
        .select(*ZONE_HOUR, ACTUAL, PREDICTED)
        .orderBy("pickup_hour")
    )


@empty_if_no_training_data(f"{_PREDICTION_SCHEMA}, residual double")
def zone_hour_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    model: Regressor = HOURLY_BOOSTING,
    zone: int | None = None,
) -> DataFrame:
    """Forecast each zone's hourly ride count from raw trips.

    Also writes the hourly feature table, the row count and time range of each split, and the time series for ``zone``.
    """
    features_df, fitted = _fit_demand_model(
        TripData(spark, data_dir, study), model, seed
    )
    out = OutputFolder.for_job(spark, out_dir, "zone_hour_demand_forecast")
    reports = {
        "hourly_demand": features_df.select(*HOURLY_DEMAND_COLUMNS),
        "splits": summarize_splits(features_df),
    }
    predictions_df = publish_forecast(out, fitted, features_df, ZONE_HOUR, reports)
    out.write_csv("zone_series", zone_test_series(predictions_df, zone))
    return predictions_df.withColumn("residual", col(ACTUAL) - col(PREDICTED))


@empty_if_no_training_data(_PREDICTION_SCHEMA)
def zone_hour_fare_forecast(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    model: Regressor = HOURLY_BOOSTING,
) -> DataFrame:
    """Forecast each zone's hourly mean fare from raw trips and write an audit report of the excluded amounts."""
    data = TripData(spark, data_dir, study)
    features_df = _examples(
        data.fare_history.select("pickup_hour", "avg_fare", *FARE_FEATURES.names),
        "avg_fare",
        study,
    )
    fitted = fit_models(
        filter_splits(features_df, TRAIN),
        FARE_FEATURES,
        ACTUAL,
        {PREDICTED: model},
        seed,
        study.training_shards,
    )
    out = OutputFolder.for_job(spark, out_dir, "zone_hour_fare_forecast")
    return publish_forecast(
        out,
        fitted,
        features_df,
        ZONE_HOUR,
        {"amount_audit": audit_amounts(data.valid_trips, AMOUNT_COLUMNS)},
    )


@empty_if_no_training_data(
    "feature string, importance double, place int, train_rows bigint"
)
def demand_feature_importance(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    seed: int = 42,
    model: Boosting = HOURLY_BOOSTING,
) -> DataFrame:
    """Return the feature importances of the boosted hourly demand model, as shares of total gain."""
    _, fitted = _fit_demand_model(TripData(spark, data_dir, study), model, seed)
    importance_df = importance_table(spark, fitted.importances(PREDICTED))
    return importance_df.withColumn(
        "train_rows", lit(fitted.preparation.train_rows).cast("long")
    )


@empty_if_no_training_data(
    "pulocationid bigint, test_cells bigint, actual_rides bigint, naive_mae double, "
    "predicted_rides double, mae double, rmse double"
)
def zone_backtest(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    seed: int = 42,
    model: Regressor = HOURLY_BOOSTING,
) -> DataFrame:
    """Evaluate the hourly demand model per zone over the test period against a naive previous-hour baseline.

    The actual and predicted time series for every zone are written to the ``zone_series`` table.
    """
    features_df, fitted = _fit_demand_model(
        TripData(spark, data_dir, study), model, seed
    )
    scored_df = (
        fitted.pipeline()
        .transform(filter_splits(features_df, TEST))
        .select(*ZONE_HOUR, "demand", "demand_lag_1h", PREDICTED)
    )
    series_df = OutputFolder.for_job(spark, out_dir, "zone_backtest").write_table(
        "zone_series", scored_df
    )
    metrics = error_metrics("demand", PREDICTED)
    return series_df.groupBy("pulocationid").agg(
        count("*").alias("test_cells"),
        F.sum("demand").alias("actual_rides"),
        error_metrics("demand", "demand_lag_1h")["mae"].alias("naive_mae"),
        F.sum(PREDICTED).alias("predicted_rides"),
        metrics["mae"].alias("mae"),
        metrics["rmse"].alias("rmse"),
    )


def rolling_month_backtest(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Backtest an autoregressive hourly demand model, refitting at each month's start and testing on that month."""
    history_df = TripData(spark, data_dir, study).demand_history.select(
        "pickup_hour", "demand", *DEMAND_LAGS
    )
    return autoregression.backtest_by_month(
        materialize(history_df, "zone-hours"), study.year
    )


@empty_if_no_training_data(
    "pulocationid bigint, forecast_hour timestamp_ntz, horizon int, predicted_demand double"
)
def next_day_zone_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Recursively forecast each zone's hourly ride count for the 24 hours after the study year ends."""
    hourly_df = zone_hours(TripData(spark, data_dir, study).valid_trips).filter(
        is_in_year(col("pickup_hour"), study.year)
    )
    observed_df = materialize(
        hourly_df.select("pulocationid", *HOUR_SLOT, "demand"), "zone-hours"
    )
    return autoregression.forecast_new_years_day(observed_df, study.year)

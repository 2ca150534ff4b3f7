"""Backfills that run the streaming jobs to completion over historical data in a few micro-batches.

Rerunning a backfill with the same ``out_dir`` processes the files added to its source table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.plans.data import TripData
from fareloom.plans.forecasting import empty_if_no_training_data
from fareloom.sources.output import OutputFolder
from fareloom.sources.tables import read_trips
from fareloom.sources.trip_files import file_month
from fareloom.streaming.live import (
    CleanTripLog,
    FareScoring,
    StreamingJob,
    RouteFeatures,
    TopRoutes,
    ZoneHourDemand,
)
from fareloom.streaming.replay import replay
from fareloom.study import Study

DEFAULT_NUM_BATCHES = 3


def _replay_trips(job: StreamingJob, batches: int) -> DataFrame:
    trips = read_trips(
        job.data.spark,
        job.data.data_dir,
        job.data.study.months,
        file_column="stored_in",
    )
    replay(job, trips, col("stored_in"), col("file_month"), batches)
    return job.current()


def stream_zone_hour_demand(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally aggregate hourly demand, mean fare and revenue per zone from the trip stream."""
    out = OutputFolder.for_job(spark, out_dir, "stream_zone_hour_demand")
    return _replay_trips(ZoneHourDemand(TripData(spark, data_dir, study), out), batches)


def stream_route_features(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update the demand model's feature table from the trip stream, including late-arriving trips."""
    out = OutputFolder.for_job(spark, out_dir, "stream_route_features")
    return _replay_trips(RouteFeatures(TripData(spark, data_dir, study), out), batches)


def stream_top_routes(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Publish the 20 busiest routes after each micro-batch of the trip stream."""
    out = OutputFolder.for_job(spark, out_dir, "stream_top_routes")
    return _replay_trips(TopRoutes(TripData(spark, data_dir, study), out), batches)


@empty_if_no_training_data(
    "pickup_date date, trip_count bigint, avg_fare double, avg_predicted_fare double, mae double, rmse double"
)
def stream_fare_scoring(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Score the trip stream with a saved fare model and return daily error metrics."""
    out = OutputFolder.for_job(spark, out_dir, "stream_fare_scoring")
    return _replay_trips(FareScoring(TripData(spark, data_dir, study), out), batches)


def stream_trip_files(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest complete raw files as they arrive and append their cleaned trips exactly once."""
    data = TripData(spark, data_dir, study)
    out = OutputFolder.for_job(spark, out_dir, "stream_trip_files")
    job = CleanTripLog(data, out)
    replay(
        job,
        data.delivered_lines(),
        col("file_name"),
        file_month(col("file_name")),
        batches,
    )
    return job.current()

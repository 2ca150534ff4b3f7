"""Trip-level cleaning, labelling and sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fareloom.ml.imputing import MedianImputer
from fareloom.operators import cleaning
from fareloom.operators.sampling import SAMPLE_SEED, sample_exactly
from fareloom.plans.data import TripData
from fareloom.sources.output import OutputFolder
from fareloom.sources.schemas import DROPOFF_TIME, LOCATIONS, PICKUP_TIME
from fareloom.study import Study


def clean_trips(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the year's valid trips picked up in the borough, with date parts, time band and zone names."""
    calendar_cols = [
        "pickup_date",
        "pickup_hr",
        "pickup_day",
        "pickup_dow",
        "pickup_week",
        "pickup_month",
        "time_of_day",
    ]
    meter_cols = [
        "payment_type",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ]
    trips_df = TripData(spark, data_dir, study).borough_trips
    return trips_df.select(
        PICKUP_TIME,
        DROPOFF_TIME,
        *calendar_cols,
        "pickup_zone",
        "dropoff_zone",
        *meter_cols,
    )


def label_trips(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return cleaned trips with human-readable zone, route, vendor, rate and payment labels."""
    labelled_df = TripData(spark, data_dir, study).labelled_trips
    location_cols = [
        "pickup_zone",
        "dropoff_zone",
        "route",
        "service_route",
        "is_airport",
    ]
    decoded_cols = ["vendor_name", "rate_name", "payment_label", "stored_and_forwarded"]
    return labelled_df.select(
        PICKUP_TIME, "pickup_date", "fare_amount", *location_cols, *decoded_cols
    )


def cleaning_funnel(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
) -> DataFrame:
    """Count the records rejected by each cleaning rule in each monthly file.

    Rejected records are written to ``removed_trips`` with the first rule they failed.
    """
    data = TripData(spark, data_dir, study)
    outcomes_df = cleaning.with_cleaning_outcome(
        data.trips, data.zones, study.year, study.borough
    )
    rejected_df = outcomes_df.filter(col("outcome") != cleaning.VALID_OUTCOME)
    OutputFolder.for_job(spark, out_dir, "cleaning_funnel").write_table(
        "removed_trips", rejected_df
    )

    counts_df = outcomes_df.groupBy("file_month", "outcome").agg(
        count("*").alias("trip_count")
    )
    file_row_count = F.sum("trip_count").over(Window.partitionBy("file_month"))
    return counts_df.withColumn("share", col("trip_count") / file_row_count)


def model_trips(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return outlier-filtered trips with their eight basic features, imputing null passenger counts with the median."""
    trips_df = TripData(spark, data_dir, study).model_trips
    imputed_df = MedianImputer(["passenger_count"]).fit(trips_df).transform(trips_df)
    return imputed_df.select(
        PICKUP_TIME, *LOCATIONS, "fare_amount", "total_amount", *cleaning.TRIP_FEATURES
    )


def sample_trips(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    size: int = 100_000,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of exactly ``size`` model trips for plots and quick experiments."""
    measure_cols = ["passenger_count", "trip_distance", "fare_amount", "total_amount"]
    trips_df = TripData(spark, data_dir, study).model_trips
    return sample_exactly(
        trips_df.select(PICKUP_TIME, DROPOFF_TIME, *LOCATIONS, *measure_cols),
        size,
        seed,
    )

"""Trip profiling jobs: data quality, distributions, correlations and cardinality estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    ln,
)

from fareloom.functions.labels import PAYMENT_LABELS, payment_label
from fareloom.functions.numbers import total
from fareloom.operators import cleaning, profiling, sketches
from fareloom.operators.moments import compute_correlations
from fareloom.operators.ranking import top_k
from fareloom.plans.data import TripData
from fareloom.sources.schemas import LOCATIONS, PICKUP_TIME
from fareloom.study import Study

AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")
TRIP_MEASURES = (
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "total_amount",
)
CHARGE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "airport_fee",
)
CHARGE_GROUP_KEYS = ("pickup_month", "vendorid", "ratecodeid", "payment_type")
CARD, CASH = 1, 2


def trip_column_profile(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count rows, missing values and distinct values for each trip column, before and after cleaning."""
    data = TripData(spark, data_dir, study)
    classified = cleaning.with_cleaning_outcome(
        data.trips, data.zones, study.year, study.borough
    )
    stage_filters = {
        "raw": lit(True),
        "valid": col("outcome").isin("year", cleaning.VALID_OUTCOME),
    }
    return profiling.profile_columns(classified, data.trips.columns, stage_filters)


def monthly_file_summary(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize each raw monthly file: row count, pickup time range, distinct pickup zones and mean fare."""
    trips = cleaning.nan_to_null(TripData(spark, data_dir, study).trips)
    return trips.groupBy("file_month").agg(
        count("*").alias("row_count"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        count_distinct("pulocationid").alias("zone_count"),
        avg("fare_amount").alias("avg_fare"),
    )


def amount_audit(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Report negative and missing fares, tips and totals that remain after basic cleaning."""
    return profiling.audit_amounts(
        TripData(spark, data_dir, study).valid_trips, AMOUNT_COLUMNS
    )


def payment_mix(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count paid trips by payment type, most frequent first."""
    counts = profiling.value_counts(
        TripData(spark, data_dir, study).paid_trips, "payment_type", "trip_count"
    )
    labelled = counts.select(
        payment_label(col("payment_type")).alias("payment_label"), "trip_count"
    ).dropna()
    return top_k(
        labelled, len(PAYMENT_LABELS), [desc("trip_count"), "payment_label"]
    ).select(*labelled.columns, "place")


def charge_breakdown(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    keys: Sequence[str] = CHARGE_GROUP_KEYS,
) -> DataFrame:
    """Sum and average passengers, distance and each charge by month, vendor, rate code and payment type."""
    agg_exprs = {
        name: {"rides": count("*"), "total": total(name), "mean": avg(name)}
        for name in CHARGE_COLUMNS
    }
    return profiling.stack_statistics(
        TripData(spark, data_dir, study).wide_trips, agg_exprs, "measure", keys
    )


def describe_trips(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize distance, duration, fare, total and passenger count for all model trips, with exact quartiles."""
    trips = TripData(spark, data_dir, study).model_trips
    return profiling.describe(
        trips, [*TRIP_MEASURES, "passenger_count"], median_filled=["passenger_count"]
    )


def trip_correlations(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute pairwise correlations between candidate features, fare and total on the raw trips."""
    columns = [
        *TRIP_MEASURES,
        "passenger_count",
        "pickup_hour",
        "pickup_dayofweek",
        "pickup_month",
    ]
    return compute_correlations(
        cleaning.with_trip_features(TripData(spark, data_dir, study).trips), columns
    )


def amount_histograms(
    spark: SparkSession, data_dir: str, study: Study = Study(), bins: int = 50
) -> DataFrame:
    """Compute equal-width histograms of fare and total amount for all model trips."""
    trips = TripData(spark, data_dir, study).model_trips
    return profiling.compute_histograms(
        trips, ["fare_amount", "total_amount"], bins, count_name="trip_count"
    )


def log_histograms_by_payment(
    spark: SparkSession, data_dir: str, study: Study = Study(), bins: int = 100
) -> DataFrame:
    """Compute equal-width histograms of ln(1 + amount) for fare, tip and total, separately for card and cash."""
    trips = TripData(spark, data_dir, study).paid_trips.filter(
        col("payment_type").isin(CARD, CASH)
    )
    log_amounts = trips.select(
        "payment_type", *(ln(1 + col(name)).alias(name) for name in AMOUNT_COLUMNS)
    )
    counts = profiling.compute_histograms(
        log_amounts, AMOUNT_COLUMNS, bins, by=["payment_type"], count_name="trip_count"
    )
    return counts.select(
        payment_label(col("payment_type")).alias("payment_label"), *counts.columns[1:]
    )


def approx_trip_quantiles(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Estimate quartiles of distance, duration, fare and total per month. Month 0 covers all months."""
    return sketches.approx_monthly_quartiles(
        TripData(spark, data_dir, study).model_trips, TRIP_MEASURES
    )


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Estimate distinct route and route-hour counts per month, to size tables before building them."""
    trips = TripData(spark, data_dir, study).clean_trips.filter(
        isnotnull("dolocationid")
    )
    keys = {
        "routes": LOCATIONS,
        "route_hours": (*LOCATIONS, "pickup_date", "pickup_hr"),
    }
    return sketches.approx_monthly_distinct_counts(trips, keys)


def approx_busy_routes(
    spark: SparkSession, data_dir: str, study: Study = Study(), share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter routes that account for at least ``share`` of all rides."""
    trips = TripData(spark, data_dir, study).clean_trips.filter(
        isnotnull("dolocationid")
    )
    heavy_hitters = sketches.find_heavy_hitters(trips, LOCATIONS, share)
    return heavy_hitters.withColumnsRenamed(
        {"key_rows": "rides_estimate", "all_rows": "all_rides"}
    )

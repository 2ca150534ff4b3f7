"""Validation and cleaning rules for raw taxi meter records.

Four subsets of trips are used throughout the library:

* *valid* trips have a positive distance, fare and duration and start in the target borough;
* *paid* trips are valid trips that also have a positive total and a non-negative tip;
* *clean* trips are valid trips in the target year, with calendar columns added;
* *model* trips, from any borough and year, have no outliers in distance, duration or amount.

Records are not deduplicated: without a trip id, duplicates cannot be distinguished from identical trips.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, month, weekday, when

from fareloom.functions import clock, labels
from fareloom.functions.numbers import known, positive, is_positive_below
from fareloom.operators.joins import join_lookup
from fareloom.operators.zones import filter_by_pickup_borough, get_pickup_zones
from fareloom.sources.schemas import DROPOFF_TIME, PICKUP_TIME

VALID_OUTCOME = "kept"

TRIP_FEATURES = (
    "trip_distance",
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_dayofweek",
    "pickup_month",
    "is_weekend",
    "time_of_day_code",
    "passenger_count",
)


@dataclass(frozen=True)
class TripLimits:
    """Exclusive upper bounds for filtering outliers. None leaves a distance or amount unbounded."""

    miles: float | None = 100
    minutes: float = 300
    fare: float | None = 500
    total: float | None = 500


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: known(name) for name in float_cols})


def _meter_validation_rules() -> dict[str, Column]:
    return {
        "fare": positive(col("fare_amount")),
        "distance": positive(col("trip_distance")),
        "time": col(PICKUP_TIME) < col(DROPOFF_TIME),
    }


def valid_trips(trips_df: DataFrame, zones_df: DataFrame, borough: str) -> DataFrame:
    """Return trips from any year with a positive fare, distance and duration and a pickup in the borough."""
    validated_df = trips_df.filter(reduce(and_, _meter_validation_rules().values()))
    return filter_by_pickup_borough(nan_to_null(validated_df), zones_df, borough)


def paid_trips(valid_df: DataFrame) -> DataFrame:
    """Return valid trips with a positive total and a non-null, non-negative tip."""
    return valid_df.filter((col("total_amount") > 0) & (col("tip_amount") >= 0))


def clean_trips(
    trips_df: DataFrame, zones_df: DataFrame, year: int, borough: str
) -> DataFrame:
    """Return the year's valid trips, with calendar and time band columns derived from the pickup time."""
    pickup = col(PICKUP_TIME)
    day, hour = pickup.cast("date"), F.hour(pickup)
    band_index = clock.time_band_index(hour)
    return (
        valid_trips(trips_df, zones_df, borough)
        .filter(clock.is_in_year(pickup, year))
        .withColumns(
            {
                "pickup_date": day,
                "pickup_hr": hour,
                "pickup_day": dayofmonth(day),
                **clock.date_parts(day),
                "band_rank": band_index,
                "time_of_day": clock.time_band_name(band_index),
            }
        )
    )


def with_cleaning_outcome(
    trips_df: DataFrame, zones_df: DataFrame, year: int, borough: str
) -> DataFrame:
    """Add an ``outcome`` to every raw record: the first cleaning rule it fails, or 'kept'."""
    borough_zones_df = get_pickup_zones(zones_df, borough).select(
        "pulocationid", lit(True).alias("in_borough")
    )
    rules = {
        **_meter_validation_rules(),
        "borough": col("in_borough"),
        "year": clock.is_in_year(col(PICKUP_TIME), year),
    }
    failures = [
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    outcome = coalesce(*failures, lit(VALID_OUTCOME)).alias("outcome")
    return join_lookup(trips_df, borough_zones_df, "pulocationid").select(
        *trips_df.columns, outcome
    )


def with_display_names(
    clean_df: DataFrame, providers_df: DataFrame, rate_codes_df: DataFrame
) -> DataFrame:
    """Add readable route, provider, rate code and payment names to clean trips."""
    enriched_df = join_lookup(
        join_lookup(clean_df, providers_df, "vendorid"), rate_codes_df, "ratecodeid"
    )
    return enriched_df.withColumns(
        {
            "route": labels.route_label("pickup_zone", "dropoff_zone"),
            "service_route": labels.route_label(
                "pickup_service_zone", "dropoff_service_zone"
            ),
            "is_airport": labels.is_airport(col("dropoff_zone")),
            "payment_label": labels.payment_label(col("payment_type")),
            "stored_and_forwarded": labels.yes_no(col("store_and_fwd_flag")),
        }
    )


def with_trip_features(trips_df: DataFrame) -> DataFrame:
    """Add the duration and pickup calendar features used by the trip-level models."""
    pickup = col(PICKUP_TIME)
    day_part = clock.day_part_code(F.hour(pickup))
    return trips_df.withColumns(
        {
            "trip_duration_minutes": clock.minutes_between(pickup, col(DROPOFF_TIME)),
            "pickup_hour": F.hour(pickup),
            "pickup_dayofweek": weekday(pickup),
            "pickup_month": month(pickup),
            "is_weekend": clock.weekend_flag(pickup),
            "time_of_day_code": day_part,
            "day_part": clock.day_part_name(day_part),
        }
    )


def model_trips(trips_df: DataFrame, limits: TripLimits = TripLimits()) -> DataFrame:
    """Keep trips whose distance, duration, fare and total are positive and below the limits, and add features."""
    pickup = col(PICKUP_TIME)
    dropoff = col(DROPOFF_TIME)
    filtered_df = trips_df.filter(
        is_positive_below(col("trip_distance"), limits.miles)
        & is_positive_below(col("fare_amount"), limits.fare)
        & is_positive_below(col("total_amount"), limits.total)
        & (pickup < dropoff)
        & (dropoff < pickup + timedelta(minutes=limits.minutes))
    )
    return with_trip_features(nan_to_null(filtered_df))

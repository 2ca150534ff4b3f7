"""Aggregate trips to one row per location and time period.

This is the only shuffle over the full fact table. Every measure is a sum or a count, so tasks partially
aggregate their trips first. Shuffle size is bounded by the number of zones and periods, which avoids
skew: even a zone with a third of all trips emits no more rows than its hours allow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hour,
    isnotnull,
    month,
    try_divide,
    unix_date,
    weekday,
)

from fareloom.functions import clock
from fareloom.functions.numbers import total
from fareloom.operators.series import with_time_lags, with_row_lags
from fareloom.sources.schemas import LOCATIONS, PICKUP_TIME

ROUTE = ("pickup_zone", "dropoff_zone")
ROUTE_BAND = (*ROUTE, "time_of_day")
ROUTE_PERIOD = ("pickup_date", "time_of_day", *ROUTE)
HOUR_SLOT = ("pickup_date", "pickup_hr")
ZONE_HOUR = ("pickup_hour", "pulocationid")

# Row-based lags of a zone's hourly series. Hours without trips have no row, so a lag can reach further back.
DEMAND_LAGS = {
    "demand_lag_1h": ("demand", 1),
    "demand_lag_24h": ("demand", clock.HOURS_PER_DAY),
    "demand_lag_168h": ("demand", clock.HOURS_PER_WEEK),
}
FARE_LAGS = {
    "avg_fare_lag_1h": ("avg_fare", 1),
    "avg_fare_lag_24h": ("avg_fare", clock.HOURS_PER_DAY),
}

# Number of leading rows in a zone's series for which the longest lag is null.
WARM_UP_CELLS = clock.HOURS_PER_WEEK

TRIP_TOTAL_COLUMNS = ("total_ride_count", "total_fare_amount", "total_trip_distance")


def aggregate_trip_totals(clean_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total the rides, fares and distance per group. The totals are additive across batches and groups."""
    return clean_df.groupBy(*keys).agg(
        count("*").alias("total_ride_count"),
        F.sum("fare_amount").alias("total_fare_amount"),
        F.sum("trip_distance").alias("total_trip_distance"),
    )


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]


def roll_up(
    totals_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = TRIP_TOTAL_COLUMNS,
) -> DataFrame:
    """Roll totals up to a coarser grain."""
    return totals_df.groupBy(*keys).agg(*sum_columns(measures))


def aggregate_by_zone_ids(
    clean_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trip totals by date, time band and pickup and dropoff zone ids.

    Grouping by small integer keys and adding names to the much smaller result takes about half as long
    as grouping by the names directly.
    """
    totals_df = aggregate_trip_totals(
        clean_df, ["pickup_date", "band_rank", *LOCATIONS, *extra_keys]
    )
    return totals_df.withColumn("time_of_day", clock.time_band_name(col("band_rank")))


def roll_up_by_route(
    named_totals_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Roll totals up by route and period, merging zone ids that share a name.

    The result is partitioned by route, so lags and summaries per route need no further shuffle.
    """
    return roll_up(named_totals_df.repartition(*ROUTE), [*ROUTE_PERIOD, *extra_keys])


def with_means(totals_df: DataFrame) -> DataFrame:
    """Add the mean fare and distance per ride to trip totals."""
    return totals_df.withColumns(
        {
            "avg_fare_amount": try_divide("total_fare_amount", "total_ride_count"),
            "avg_trip_distance": try_divide("total_trip_distance", "total_ride_count"),
        }
    )


def aggregate_trips(clean_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute totals and means of clean trips at any grain. Null keys form their own groups."""
    return with_means(aggregate_trip_totals(clean_df, keys))


def with_previous_day_lags(route_periods_df: DataFrame) -> DataFrame:
    """Add the ride count, mean fare and mean distance of the same route and time band one calendar day earlier.

    If the input grain is finer than a time band, counts are summed and means are averaged without weights.
    """
    lags = {
        "lag_demand": (F.sum("total_ride_count"), 1),
        "lag_fare": (avg("avg_fare_amount"), 1),
        "lag_distance": (avg("avg_trip_distance"), 1),
    }
    return with_time_lags(route_periods_df, ROUTE_BAND, unix_date("pickup_date"), lags)


def with_last_observed_day_lag(route_periods_df: DataFrame) -> DataFrame:
    """Add the ride count of the same route and time band on its previous date with trips, or 0."""
    return with_row_lags(
        route_periods_df,
        ROUTE_BAND,
        "pickup_date",
        {"lag_demand": ("total_ride_count", 1)},
        default=0,
    )


def with_previous_band_lag(route_periods_df: DataFrame) -> DataFrame:
    """Add the time band's rank and the ride count of the route's previous observed band that day, or null."""
    ranked_df = route_periods_df.withColumn(
        "band_rank", clock.band_rank(col("time_of_day"))
    )
    lags = {"lag_band_demand": ("total_ride_count", 1)}
    return with_row_lags(ranked_df, [*ROUTE, "pickup_date"], "band_rank", lags)


def zone_hours(trips_df: DataFrame) -> DataFrame:
    """Aggregate demand, fares, tips and revenue per pickup zone id and wall-clock hour with trips."""
    pickup = col(PICKUP_TIME)
    by_zone_hour = trips_df.groupBy(
        "pulocationid",
        pickup.cast("date").alias("pickup_date"),
        hour(pickup).alias("pickup_hr"),
    )
    return by_zone_hour.agg(
        count("*").alias("demand"),
        avg("fare_amount").alias("avg_fare"),
        avg("tip_amount").alias("avg_tips"),
        avg(col("fare_amount") + col("tip_amount")).alias("avg_profit"),
        total("fare_amount").alias("total_fares"),
        total("total_amount").alias("total_revenue"),
    ).withColumn(
        "pickup_hour", clock.timestamp_at_hour(col("pickup_date"), col("pickup_hr"))
    )


def build_zone_hour_history(zone_hours_df: DataFrame) -> DataFrame:
    """Add lag and calendar features to zone-hour aggregates and drop each zone's warm-up rows."""
    lagged_df = with_row_lags(
        zone_hours_df, ["pulocationid"], "pickup_hour", DEMAND_LAGS | FARE_LAGS
    )
    day = col("pickup_date")
    return lagged_df.filter(isnotnull("demand_lag_168h")).withColumns(
        {
            "hour": col("pickup_hr"),
            "day_of_week": weekday(day),
            "month": month(day),
            "is_weekend": clock.weekend_flag(day),
        }
    )


def with_demand_time_lags(zone_hours_df: DataFrame) -> DataFrame:
    """Add a zone's demand exactly one hour, one day and one week earlier; 0 for hours without trips."""
    offsets = {
        "demand_hour_ago": 1,
        "demand_day_ago": clock.HOURS_PER_DAY,
        "demand_week_ago": clock.HOURS_PER_WEEK,
    }
    lags = {name: (F.sum("demand"), hours) for name, hours in offsets.items()}
    return with_time_lags(
        zone_hours_df, ["pulocationid"], clock.epoch_hour(col("pickup_hour")), lags
    )

"""Route-level aggregate tables, lag features, and route and pickup zone reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions import clock
from fareloom.operators import cells
from fareloom.operators.cells import HOUR_SLOT, ROUTE, ROUTE_PERIOD
from fareloom.operators.context import CORE_WEATHER
from fareloom.operators.series import with_last_observed_total
from fareloom.plans.data import TripData
from fareloom.reports import places
from fareloom.study import Study

LABELLED_GRAIN = (
    "pickup_date",
    "time_of_day",
    "route",
    "service_route",
    "vendor_name",
    "rate_name",
)


def route_period_cells(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate rides, fare and distance by date, time band and route, and join daily weather and holidays."""
    data = TripData(spark, data_dir, study)
    calendar_cols = clock.date_parts(col("pickup_date"))
    measure_cols = [
        "total_ride_count",
        "avg_fare_amount",
        "total_trip_distance",
        "avg_trip_distance",
    ]
    enriched_df = data.with_day_context(data.route_cells).withColumns(calendar_cols)
    return enriched_df.select(
        *ROUTE_PERIOD, *calendar_cols, *measure_cols, *CORE_WEATHER, "holiday"
    )


def wide_route_cells(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the route table with actual destinations, rain, snow, weather flags and all holidays and observances.

    ``lag_demand`` is the ride count on the previous date with trips for the route and time band, regardless of the gap.
    """
    return TripData(spark, data_dir, study).wide_table


def aggregate_labelled_trips(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    keys: Sequence[str] = LABELLED_GRAIN,
) -> DataFrame:
    """Aggregate ride count and mean fare by actual route, vendor, rate or any other labelled trip columns.

    Trips with a null in any of the ``keys`` are dropped. If the keys include the date, the extended weather and
    holiday columns are joined. If they also include the time band and route (as ``route`` or as both zones),
    ``lag_demand`` is added: the ride count for that route and time band on its previous date with trips.
    """
    data = TripData(spark, data_dir, study)
    agg_df = cells.aggregate_trips(data.labelled_trips.dropna(subset=list(keys)), keys)
    agg_df = agg_df.select(*keys, "total_ride_count", "avg_fare_amount")
    series_keys = ["route", "time_of_day"] if "route" in keys else cells.ROUTE_BAND
    if {"pickup_date", *series_keys} <= set(keys):
        agg_df = with_last_observed_total(
            agg_df, series_keys, "pickup_date", "total_ride_count", "lag_demand"
        )
    return data.with_wide_context(agg_df) if "pickup_date" in keys else agg_df


def route_calendar_lags(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each route period with the previous calendar day's rides, fare and distance, defaulting to 0."""
    lagged_df = cells.with_previous_day_lags(
        TripData(spark, data_dir, study).route_cells
    )
    return lagged_df.select(
        *ROUTE_PERIOD, "total_ride_count", "lag_demand", "lag_fare", "lag_distance"
    )


def hourly_route_lags(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return hourly route aggregates with the previous day's rides and fare for the whole time band."""
    lagged_df = cells.with_previous_day_lags(
        cells.with_means(TripData(spark, data_dir, study).route_totals("pickup_hr"))
    )
    return lagged_df.select(
        *HOUR_SLOT,
        *ROUTE,
        "total_ride_count",
        "avg_fare_amount",
        "lag_demand",
        "lag_fare"
    )


def intraday_band_lag(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each route period with the ride count of the route's previous observed time band on the same day."""
    lagged_df = cells.with_previous_band_lag(
        TripData(spark, data_dir, study).wide_cells
    )
    return lagged_df.select(
        *ROUTE_PERIOD, "band_rank", "total_ride_count", "lag_band_demand"
    )


def route_totals(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate annual rides, fares, revenue, passengers and distance by route, flagging the 40 busiest routes."""
    return places.total_by_route(TripData(spark, data_dir, study).wide_trips)


def route_profitability(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return demand, fare and fare per unit distance for each route."""
    return places.labelled_routes(TripData(spark, data_dir, study).route_cells)


def route_rankings(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    size: int = 20,
    min_rides: int = 1000,
) -> DataFrame:
    """Return the top routes by demand and, among those meeting ``min_rides``, by fare and profitability."""
    return places.rank_routes(
        TripData(spark, data_dir, study).route_cells, size, min_rides
    )


def zone_profitability(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return demand, fare and fare per unit distance for each pickup zone."""
    return places.profitability(
        TripData(spark, data_dir, study).route_cells, ["pickup_zone"]
    )


def zone_map_table(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the borough's zone geometries with demand, fare, distance and profitability for map plotting."""
    data = TripData(spark, data_dir, study)
    return places.zone_map(data.route_cells, data.table("zone_shapes"), study.borough)


def top_zones_by_cell_demand(
    spark: SparkSession, data_dir: str, study: Study = Study(), size: int = 15
) -> DataFrame:
    """Return the top pickup zones by mean ride count per route period, with a fare comparison."""
    return places.busiest_zones(TripData(spark, data_dir, study).route_cells, size)

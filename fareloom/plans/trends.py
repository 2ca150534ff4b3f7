"""Demand and fare trends by day, hour, time band, weekday, month and weather."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.cells import aggregate_trips
from fareloom.operators.context import CORE_WEATHER, with_weather
from fareloom.operators.moments import compute_correlations
from fareloom.operators.profiling import compute_histograms
from fareloom.operators.zones import filter_named_routes
from fareloom.plans.data import TripData
from fareloom.reports import daily, periods
from fareloom.study import Study


def daily_demand_weather(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return daily ride counts with weather, weekday and holiday columns."""
    data = TripData(spark, data_dir, study)
    daily_df = aggregate_trips(filter_named_routes(data.borough_trips), ["pickup_date"])
    return daily.demand_with_weather(daily_df, data.weather, data.public_holidays)


def daily_demand_logs(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return log-transformed daily ride counts, rainfall and wind gusts."""
    data = TripData(spark, data_dir, study)
    return daily.demand_on_log_scales(data.wide_cells, data.weather)


def daily_fare_distance(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the daily mean fare with demand, distance, weekday and holiday columns."""
    data = TripData(spark, data_dir, study)
    return daily.fare_with_distance(data.route_cells, data.public_holidays)


def daily_fare_weather(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the daily mean fare with weather columns and a temperature interaction term."""
    data = TripData(spark, data_dir, study)
    return daily.fare_with_weather(data.route_cells, data.weather)


def demand_by_weather(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return mean daily ride counts by freezing rain, thunder, low visibility, cloud cover and wind."""
    data = TripData(spark, data_dir, study)
    return daily.demand_by_condition(data.wide_days, data.weather)


def weather_correlations(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute pairwise correlations between daily ride count, temperature, cloud cover and wind."""
    data = TripData(spark, data_dir, study)
    return compute_correlations(
        with_weather(data.wide_days, data.weather), ["total_ride_count", *CORE_WEATHER]
    )


def daily_weather_histograms(
    spark: SparkSession, data_dir: str, study: Study = Study(), bins: int = 10
) -> DataFrame:
    """Compute histograms of daily ride count, temperature, wind and cloud cover for days with trips."""
    data = TripData(spark, data_dir, study)
    daily_df = with_weather(data.wide_days, data.weather)
    return compute_histograms(
        daily_df, ["total_ride_count", *CORE_WEATHER], bins, count_name="day_count"
    )


def holiday_demand(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare ride counts on each holiday or observance with a baseline of regular days on the same weekday."""
    data = TripData(spark, data_dir, study)
    return daily.compare_holidays_to_baseline(data.wide_days, data.holidays)


def hourly_demand_fare_profile(
    spark: SparkSession, data_dir: str, study: Study = Study(), weighted: bool = False
) -> DataFrame:
    """Return the borough's average ride count and fare by hour of day, flagging higher-fare hours."""
    return periods.by_hour(TripData(spark, data_dir, study).hour_slots, weighted)


def band_profile(
    spark: SparkSession, data_dir: str, study: Study = Study(), weighted: bool = False
) -> DataFrame:
    """Return the borough's mean hourly ride count and fare by time band, in chronological order."""
    return periods.by_band(TripData(spark, data_dir, study).hour_slots, weighted)


def demand_heatmap(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the borough's mean ride counts as a weekday-by-hour pivot table."""
    return periods.weekday_hour_heatmap(TripData(spark, data_dir, study).hour_slots)


def fare_by_month(
    spark: SparkSession, data_dir: str, study: Study = Study(), weighted: bool = False
) -> DataFrame:
    """Return mean fare and route demand by month, flagging higher-fare months."""
    return periods.by_month(TripData(spark, data_dir, study).route_cells, weighted)


def fare_by_weekday(
    spark: SparkSession, data_dir: str, study: Study = Study(), weighted: bool = False
) -> DataFrame:
    """Return mean fare and route demand by weekday, flagging higher-fare days."""
    return periods.by_weekday(TripData(spark, data_dir, study).route_cells, weighted)

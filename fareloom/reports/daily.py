"""Daily demand and fare reports, enriched with weather and calendar data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    isnull,
    lit,
    ln,
    try_divide,
    weekday,
    when,
)

from fareloom.functions import clock
from fareloom.functions.numbers import min_max_scale
from fareloom.operators.context import CORE_WEATHER, with_holiday, with_weather
from fareloom.operators.ranking import over_all_rows

WEATHER_FACTORS = (
    "freezing_rain",
    "thunder",
    "low_vis",
    "cloud_coverage",
    "reported_wind",
)


def _day_name(date_col: str) -> Column:
    return clock.day_name(weekday(date_col)).alias("day_name")


def daily_rides(agg_df: DataFrame) -> DataFrame:
    """Sum ride counts for each observed pickup date."""
    return agg_df.groupBy("pickup_date").agg(
        F.sum("total_ride_count").alias("total_ride_count")
    )


def demand_with_weather(
    agg_df: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return daily rides with day of week, holiday, weather and min-max scaled exp(cloud cover)."""
    daily_df = with_holiday(with_weather(daily_rides(agg_df), weather), holidays)
    exp_cover = exp("cloud_coverage")
    scaled_cover = min_max_scale(
        exp_cover, over_all_rows(F.min(exp_cover)), over_all_rows(F.max(exp_cover))
    )
    return daily_df.select(
        "pickup_date",
        "total_ride_count",
        _day_name("pickup_date"),
        "holiday",
        *CORE_WEATHER,
        scaled_cover.alias("scaled_exp_cloud_cover"),
    )


def demand_on_log_scales(agg_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Return daily rides, precipitation and gust speed with their natural logs (null for non-positive values)."""
    daily_df = agg_df.groupBy("pickup_date").agg(
        F.sum("total_ride_count").alias("total_ride_count"),
        avg("total_ride_count").alias("avg_ride_count"),
    )
    return with_weather(
        daily_df, weather, ["max_temp", "precip", "gust_speed"]
    ).withColumns(
        {
            "log_ride_count": ln("total_ride_count"),
            "log_precip": ln("precip"),
            "log_gust": ln("gust_speed"),
        }
    )


def fare_with_distance(agg_df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return daily average fare, ride count and distance, with day of week and holiday."""
    daily_df = agg_df.groupBy("pickup_date").agg(
        avg("avg_fare_amount").alias("avg_fare_amount"),
        F.sum("total_ride_count").alias("demand"),
        F.sum("total_trip_distance").alias("total_trip_distance"),
    )
    distance_per_ride = try_divide("total_trip_distance", "demand").alias(
        "avg_distance_per_ride"
    )
    return with_holiday(
        daily_df.select("*", distance_per_ride, _day_name("pickup_date")), holidays
    )


def fare_with_weather(agg_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Return daily average fare with weather and an interaction term of fare times squared temperature."""
    daily_df = agg_df.groupBy("pickup_date").agg(
        avg("avg_fare_amount").alias("daily_avg_fare_amount")
    )
    interaction = F.pow("max_temp", 2) * col("daily_avg_fare_amount")
    return with_weather(daily_df, weather).withColumn(
        "temp_squared_x_fare", interaction
    )


def demand_by_condition(
    agg_df: DataFrame, weather: DataFrame, factors: Sequence[str] = WEATHER_FACTORS
) -> DataFrame:
    """Return average daily rides per observed value of each weather factor. Booleans are cast to 0 and 1."""
    daily_df = with_weather(daily_rides(agg_df), weather, factors, "inner")
    factor_cols = [col(name).cast("double") for name in factors]
    unpivoted_df = daily_df.unpivot(
        "total_ride_count", factor_cols, "factor", "factor_value"
    )
    return (
        unpivoted_df.filter(isnotnull("factor_value"))
        .groupBy("factor", "factor_value")
        .agg(
            count("*").alias("day_count"),
            avg("total_ride_count").alias("avg_daily_rides"),
        )
    )


def compare_holidays_to_baseline(agg_df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each holiday's ride count with the average of observed non-holidays on the same day of week."""
    df = (
        daily_rides(agg_df)
        .withColumnRenamed("pickup_date", "holiday_date")
        .join(holidays, "holiday_date", "full")
    )
    non_holiday_rides = when(isnull("holiday"), col("total_ride_count"))
    comparison_df = df.select(
        *holidays.columns,
        _day_name("holiday_date"),
        coalesce("total_ride_count", lit(0)).alias("rides"),
        avg(non_holiday_rides)
        .over(Window.partitionBy(weekday("holiday_date")))
        .alias("usual_rides"),
    )
    return comparison_df.filter(isnotnull("holiday"))

"""Demand and fare seasonality by hour, time band, day of week and month.

Every report takes trip aggregates with ``pickup_date``, ``total_ride_count`` and ``avg_fare_amount``
columns; hourly and time band reports also require ``pickup_hr``. With ``weighted``, average fares are
weighted by ride count instead of weighting each row equally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, month, try_divide, weekday

from fareloom.functions import clock
from fareloom.operators.ranking import flag_above_mean


def average_cells_by(
    agg_df: DataFrame, *keys: Column | str, weighted: bool = False
) -> DataFrame:
    """Group trip aggregates by ``keys`` and compute ``avg_demand`` and ``avg_fare_amount``."""
    rides = col("total_ride_count")
    fare = col("avg_fare_amount")
    mean_fare = try_divide(F.sum(fare * rides), F.sum(rides)) if weighted else avg(fare)
    return agg_df.groupBy(*keys).agg(
        avg(rides).alias("avg_demand"), mean_fare.alias("avg_fare_amount")
    )


def _flag_high_fare_periods(period_df: DataFrame) -> DataFrame:
    return flag_above_mean(period_df, "avg_fare_amount", "overall_mean_fare")


def _band() -> Column:
    return clock.time_band(col("pickup_hr")).alias("time_of_day")


def _band_rank() -> Column:
    return clock.band_rank(col("time_of_day")).alias("band_rank")


def by_hour(agg_df: DataFrame, weighted: bool = False) -> DataFrame:
    """Return average demand and fare by hour of day, flagging fares above the mean across hours."""
    return _flag_high_fare_periods(
        average_cells_by(agg_df, "pickup_hr", weighted=weighted)
    )


def by_weekday(agg_df: DataFrame, weighted: bool = False) -> DataFrame:
    """Return average fare and demand by day of week, flagging fares above the mean across days."""
    weekday_df = average_cells_by(
        agg_df, weekday("pickup_date").alias("pickup_dow"), weighted=weighted
    )
    day_name = clock.day_name(col("pickup_dow")).alias("day_name")
    return _flag_high_fare_periods(
        weekday_df.select("pickup_dow", day_name, "avg_fare_amount", "avg_demand")
    )


def by_month(agg_df: DataFrame, weighted: bool = False) -> DataFrame:
    """Return average fare and demand by month, flagging fares above the mean across months."""
    monthly_df = average_cells_by(
        agg_df, month("pickup_date").alias("pickup_month"), weighted=weighted
    )
    month_name = clock.month_name(col("pickup_month")).alias("month_name")
    return _flag_high_fare_periods(
        monthly_df.select("pickup_month", month_name, "avg_fare_amount", "avg_demand")
    )


def by_band(agg_df: DataFrame, weighted: bool = False) -> DataFrame:
    """Return average hourly demand and fare by time band, in chronological order."""
    band_df = average_cells_by(agg_df, _band(), weighted=weighted)
    return band_df.select(
        "time_of_day", _band_rank(), "avg_demand", "avg_fare_amount"
    ).orderBy("band_rank")


def by_band_and_day_type(agg_df: DataFrame) -> DataFrame:
    """Return average hourly demand by time band and day type (weekday or weekend)."""
    day_type = clock.day_type(clock.weekend_flag(col("pickup_date"))).alias("day_type")
    grouped_df = agg_df.groupBy(_band(), day_type).agg(
        count("*").alias("cell_count"), avg("total_ride_count").alias("avg_demand")
    )
    return grouped_df.select(
        "time_of_day", "day_type", _band_rank(), "cell_count", "avg_demand"
    )


def weekday_hour_heatmap(agg_df: DataFrame) -> DataFrame:
    """Pivot average demand to one row per day of week with columns ``h00`` to ``h23``, null where unobserved."""
    hourly_df = agg_df.groupBy(
        weekday("pickup_date").alias("pickup_dow"), "pickup_hr"
    ).agg(avg("total_ride_count").alias("rides"))
    pivoted_df = hourly_df.groupBy("pickup_dow").agg(
        *(
            expr(f"max(rides) FILTER (WHERE pickup_hr = {hour}) AS h{hour:02d}")
            for hour in range(clock.HOURS_PER_DAY)
        )
    )
    day_name = clock.short_day_name(col("pickup_dow")).alias("day_name")
    return pivoted_df.select("pickup_dow", day_name, *pivoted_df.columns[1:])

"""Summaries of the hourly time series per zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, min_by

from fareloom.functions import clock
from fareloom.operators.cells import WARM_UP_CELLS
from fareloom.operators.joins import join_lookup
from fareloom.operators.ranking import top_k
from fareloom.operators.zones import filter_by_borough

CALENDAR_PARTS = ("hour", "day_of_week", "month", "is_weekend")


def as_period_cells(history: DataFrame) -> DataFrame:
    """Rename zone-hour columns to match the schema expected by the period reports."""
    return history.withColumnsRenamed(
        {"demand": "total_ride_count", "avg_fare": "avg_fare_amount"}
    )


def by_band_and_zone(history: DataFrame) -> DataFrame:
    """Aggregate demand, fare and revenue by time band and zone, taking calendar features from the earliest row."""
    return history.groupBy(
        clock.time_band(col("hour")).alias("time_of_day"), "pulocationid"
    ).agg(
        avg("demand").alias("demand"),
        avg("avg_fare").alias("avg_fare"),
        F.sum("total_revenue").alias("total_revenue"),
        *(min_by(name, "pickup_hour").alias(name) for name in CALENDAR_PARTS),
    )


def revenue_by_hour(history: DataFrame) -> DataFrame:
    """Return average demand, metered fare, tip and fare plus tip by hour of day."""
    return history.groupBy("pickup_hr").agg(
        avg("demand").alias("avg_demand"),
        *(avg(name).alias(name) for name in ("avg_fare", "avg_tips", "avg_profit")),
    )


def busiest_zones(history: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    """Return the top k zone IDs by pickups per active hour. Zone names are joined after the top-k filter."""
    zone_averages = history.groupBy("pulocationid").agg(
        avg("demand").alias("avg_demand"), avg("avg_fare").alias("avg_fare")
    )
    top_zones = top_k(zone_averages, k, [desc("avg_demand"), "pulocationid"])
    joined_df = join_lookup(
        top_zones,
        zones.selectExpr("locationid AS pulocationid", "zone_name"),
        "pulocationid",
    )
    return joined_df.select(
        "place", "pulocationid", "zone_name", "avg_demand", "avg_fare"
    )


def find_short_history_zones(
    agg_df: DataFrame, zones: DataFrame, borough: str
) -> DataFrame:
    """Return the borough's zones whose observed hours do not exceed the lag warm-up period."""
    counts = agg_df.groupBy(col("pulocationid").alias("locationid")).agg(
        F.sum("demand").alias("trip_count"), count("*").alias("observed_hours")
    )
    joined_df = (
        filter_by_borough(zones, borough)
        .select("locationid", "zone_name")
        .join(counts, "locationid", "left")
    )
    return joined_df.fillna(0, ["trip_count", "observed_hours"]).filter(
        col("observed_hours") <= WARM_UP_CELLS
    )


def summarize_splits(history: DataFrame) -> DataFrame:
    """Return the row count, zone count, time range and average demand of each ``split``."""
    return history.groupBy("split").agg(
        count("*").alias("cell_count"),
        count_distinct("pulocationid").alias("zone_count"),
        F.min("pickup_hour").alias("first_hour"),
        F.max("pickup_hour").alias("last_hour"),
        avg("demand").alias("avg_demand"),
    )

"""Hourly time series per zone: feature tables, exports and summaries.

Tables with lag features start at each zone's 169th observed hour, the first with a full week of lags.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull

from fareloom.functions import clock
from fareloom.operators import cells
from fareloom.operators.cells import DEMAND_LAGS, FARE_LAGS, HOUR_SLOT, ZONE_HOUR
from fareloom.operators.profiling import value_counts
from fareloom.operators.sampling import temporal_split
from fareloom.operators.series import build_year_grid, zero_fill_grid
from fareloom.plans.data import TripData
from fareloom.reports import periods, zone_hours
from fareloom.reports.zone_hours import CALENDAR_PARTS, as_period_cells
from fareloom.sources.output import OutputFolder
from fareloom.sources.storage import materialize
from fareloom.study import Study

HOURLY_DEMAND_COLUMNS = (
    *ZONE_HOUR,
    "demand",
    "avg_fare",
    "total_revenue",
    *CALENDAR_PARTS,
    *DEMAND_LAGS,
)


def hourly_demand_export(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
) -> DataFrame:
    """Return zone-hour demand with calendar and lag features, and export it as CSV sorted by zone and hour."""
    df = materialize(
        TripData(spark, data_dir, study).demand_history.select(*HOURLY_DEMAND_COLUMNS),
        "zone-hours",
    )
    output = OutputFolder.for_job(spark, out_dir, "hourly_demand_export")
    output.write_csv("hourly_demand", df.orderBy("pulocationid", "pickup_hour"))
    return df


def band_zone_export(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
) -> DataFrame:
    """Roll up zone-hour demand by time band and zone, and export it as CSV along with row counts per band."""
    df = materialize(
        zone_hours.by_band_and_zone(TripData(spark, data_dir, study).demand_history),
        "band-zones",
    )
    output = OutputFolder.for_job(spark, out_dir, "band_zone_export")
    output.write_reports(
        {"band_zones": df, "rows_per_band": value_counts(df, "time_of_day")}
    )
    return df


def zone_hour_fare_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the average fare, tip and their sum per zone-hour, with demand and fare lags."""
    history = TripData(spark, data_dir, study).fare_history
    return history.select(
        *ZONE_HOUR,
        "demand",
        "avg_fare",
        "avg_tips",
        "avg_profit",
        *DEMAND_LAGS,
        *FARE_LAGS
    )


def zone_hour_clock_lags(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return zone-hour demand with time-based lags of one hour, day and week, which stay correct across gaps."""
    hourly_df = cells.zone_hours(TripData(spark, data_dir, study).valid_trips)
    return cells.with_demand_time_lags(hourly_df.select(*ZONE_HOUR, "demand"))


def dense_zone_hour_grid(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build a zero-filled grid covering every date of the year for each observed hour and pickup zone."""
    keys = [*HOUR_SLOT, "pickup_zone"]
    measures = ["total_ride_count", "avg_fare_amount", "total_trip_distance"]
    trips = TripData(spark, data_dir, study).clean_trips.filter(
        isnotnull("pickup_zone")
    )
    observed = materialize(
        cells.aggregate_trips(trips, keys).select(*keys, *measures), "zone-hours"
    )

    hours = observed.agg(collect_set("pickup_hr")).scalar()
    grid = build_year_grid(observed.select("pickup_zone").distinct(), study.year, hours)
    calendar_cols = clock.date_parts(col("pickup_date"))
    return (
        zero_fill_grid(grid, observed)
        .withColumns(calendar_cols)
        .select(*keys, *calendar_cols, *measures)
    )


def zones_without_history(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the borough's zones with too few active hours to appear in the hourly tables and forecasts."""
    data = TripData(spark, data_dir, study)
    return zone_hours.find_short_history_zones(
        cells.zone_hours(data.valid_trips), data.zones, study.borough
    )


def temporal_split_summary(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize the size and time range of the zone-hour series on each side of the cutoff."""
    history = TripData(spark, data_dir, study).demand_history
    return zone_hours.summarize_splits(
        temporal_split(history, "pickup_hour", study.cutoff)
    )


def top_zones_by_hourly_demand(
    spark: SparkSession, data_dir: str, study: Study = Study(), size: int = 15
) -> DataFrame:
    """Return the top zones by pickups per active hour, with their names and average fares."""
    data = TripData(spark, data_dir, study)
    return zone_hours.busiest_zones(data.fare_history, data.zones, size)


def fare_profit_by_hour(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare the metered fare with fare plus tip by hour of day."""
    return zone_hours.revenue_by_hour(TripData(spark, data_dir, study).fare_history)


def demand_by_band_daytype(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return average zone-hour demand by time band and day type (weekday or weekend), for shift planning."""
    return periods.by_band_and_day_type(
        as_period_cells(TripData(spark, data_dir, study).demand_history)
    )


def zone_hour_heatmap(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Pivot average zone-hour demand by day of week and hour of day."""
    return periods.weekday_hour_heatmap(
        as_period_cells(TripData(spark, data_dir, study).demand_history)
    )


def zone_hour_band_profile(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return average zone-hour demand and fare by time band."""
    return periods.by_band(
        as_period_cells(TripData(spark, data_dir, study).demand_history)
    )


def zone_hour_fare_by_hour(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return average zone-hour paid rides and fare by hour of day, flagging above-average fares."""
    return periods.by_hour(
        as_period_cells(TripData(spark, data_dir, study).fare_history)
    )


def zone_hour_fare_by_month(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return average zone-hour paid rides and fare by month, flagging above-average fares."""
    return periods.by_month(
        as_period_cells(TripData(spark, data_dir, study).fare_history)
    )

"""Input tables and derived datasets shared by most jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.labels import route_label
from fareloom.operators import cells, cleaning, context
from fareloom.operators.sampling import random_split, temporal_split
from fareloom.operators.zones import (
    clean_zones,
    collapse_dropoff_ids,
    collapse_dropoffs,
    filter_named_routes,
    filter_by_pickup_borough,
    with_dropoff_zone,
)
from fareloom.sources.schemas import PICKUP_TIME
from fareloom.sources.tables import read_table, read_trips
from fareloom.sources.text_lines import read_csv_in_place, read_csv_lines
from fareloom.sources.trip_files import select_months
from fareloom.study import Study

# Weather columns of the wide tables, where the daily maximum temperature is named ``temp_high``.
WIDE_WEATHER = ("temp_high", "precip", "snow", "max_wind_speed", "cloud_coverage")


class TripData:
    """Views over a data directory, scoped to a study. Only the tables that a job uses need to exist."""

    def __init__(
        self, spark: SparkSession, data_dir: str, study: Study = Study()
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.study = study

    def with_trips(self, trips: DataFrame) -> "TripData":
        """Return a copy backed by the given trips (a stream, a batch or parsed files). Lookups are reloaded."""
        data = TripData(self.spark, self.data_dir, self.study)
        data.trips = trips
        return data

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.data_dir, name)

    def delivered_lines(
        self, csv_dir: str | None = None, numbered: bool = True
    ) -> DataFrame:
        """Read raw CSV lines for the study's months from ``csv_dir``, or from ``trip_lines`` by default.

        If ``numbered`` is False, files under ``csv_dir`` are read with ``read_csv_in_place``; see it for details.
        """
        if csv_dir is None:
            return select_months(self.table("trip_lines"), self.study.months)
        return (read_csv_lines if numbered else read_csv_in_place)(
            self.spark, csv_dir, self.study.months
        )

    @cached_property
    def trips(self) -> DataFrame:
        """Raw trip records from the study's monthly files."""
        return read_trips(self.spark, self.data_dir, self.study.months)

    @cached_property
    def zones(self) -> DataFrame:
        """The cleaned zone lookup table."""
        return clean_zones(self.table("zones"))

    @cached_property
    def weather(self) -> DataFrame:
        """The city's daily weather."""
        return context.clean_weather(self.table("weather_reports"))

    @cached_property
    def holidays(self) -> DataFrame:
        """All public holidays and observances."""
        return context.clean_holidays(self.table("holidays"))

    @property
    def public_holidays(self) -> DataFrame:
        """Public holidays only, excluding observances."""
        return context.public_holidays(self.holidays)

    @property
    def valid_trips(self) -> DataFrame:
        """Trips from any year that start in the borough and have a positive fare, distance and duration."""
        return cleaning.valid_trips(self.trips, self.zones, self.study.borough)

    @property
    def paid_trips(self) -> DataFrame:
        """Valid trips with a plausible total and tip."""
        return cleaning.paid_trips(self.valid_trips)

    @property
    def clean_trips(self) -> DataFrame:
        """Valid trips in the study year, with calendar and pickup zone columns."""
        return cleaning.clean_trips(
            self.trips, self.zones, self.study.year, self.study.borough
        )

    @property
    def wide_trips(self) -> DataFrame:
        """Clean trips with uncollapsed dropoff zones."""
        return with_dropoff_zone(self.clean_trips, self.zones)

    @property
    def borough_trips(self) -> DataFrame:
        """Clean trips with non-airport dropoffs outside the borough collapsed into one zone."""
        return collapse_dropoffs(self.wide_trips, self.study.borough)

    @property
    def labelled_trips(self) -> DataFrame:
        """Clean trips with uncollapsed dropoff zones and display names for routes and codes."""
        return cleaning.with_display_names(
            self.wide_trips, self.table("providers"), self.table("rate_codes")
        )

    @property
    def model_trips(self) -> DataFrame:
        """Trips with outliers removed, features added and a train/test split at the study's cutoff."""
        return self.trips_within(cleaning.TripLimits())

    def trips_within(self, limits: cleaning.TripLimits) -> DataFrame:
        """Build ``model_trips`` with custom outlier limits."""
        return temporal_split(
            cleaning.model_trips(self.trips, limits), PICKUP_TIME, self.study.cutoff
        )

    def split_cells(self, df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
        """Add a ``split`` column to route aggregates: random by key, or temporal if set in the study."""
        if self.study.split_routes_by_time:
            return temporal_split(df, "pickup_date", self.study.cutoff)
        return random_split(df, keys, seed=seed)

    def route_totals(
        self, *extra_keys: str, wide: bool = False, named_only: bool = True
    ) -> DataFrame:
        """Aggregate trips by date, time band, route and ``extra_keys``, collapsing dropoffs unless ``wide``."""
        borough = self.study.borough
        trips = (
            self.clean_trips if wide else collapse_dropoff_ids(self.wide_trips, borough)
        )
        zone_id_totals = cells.aggregate_by_zone_ids(trips, extra_keys)
        totals = with_dropoff_zone(
            filter_by_pickup_borough(zone_id_totals, self.zones, borough), self.zones
        )
        totals = totals if wide else collapse_dropoffs(totals, borough)
        return cells.roll_up_by_route(
            filter_named_routes(totals) if named_only else totals, extra_keys
        )

    @property
    def route_cells(self) -> DataFrame:
        """Trip aggregates by date, time band and named route, with dropoffs collapsed as in ``borough_trips``."""
        return cells.with_means(self.route_totals())

    @property
    def wide_cells(self) -> DataFrame:
        """Trip aggregates by date, time band and named route, with uncollapsed dropoff zones."""
        return cells.with_means(self.route_totals(wide=True))

    @property
    def wide_table(self) -> DataFrame:
        """``wide_cells`` with the route label, last observed demand, and extended weather and holiday columns."""
        route = route_label(*cells.ROUTE).alias("route")
        measures = ["total_ride_count", "avg_fare_amount", "lag_demand"]
        lagged = cells.with_last_observed_day_lag(self.wide_cells)
        return self.with_wide_context(
            lagged.select(*cells.ROUTE_PERIOD, route, *measures)
        )

    @property
    def wide_days(self) -> DataFrame:
        """Daily aggregates of the trips underlying ``wide_cells``."""
        return cells.aggregate_trips(
            filter_named_routes(self.wide_trips), ["pickup_date"]
        )

    @property
    def hour_slots(self) -> DataFrame:
        """Trip aggregates by date and hour, across all zones."""
        return cells.aggregate_trips(self.clean_trips, cells.HOUR_SLOT)

    @property
    def demand_history(self) -> DataFrame:
        """Hourly time series of valid trips per zone, with lag features."""
        return cells.build_zone_hour_history(cells.zone_hours(self.valid_trips))

    @property
    def fare_history(self) -> DataFrame:
        """Hourly time series of paid trips per zone, with lag features."""
        return cells.build_zone_hour_history(cells.zone_hours(self.paid_trips))

    def with_day_context(self, df: DataFrame) -> DataFrame:
        """Join the core weather columns and public holidays by date."""
        return context.with_holiday(
            context.with_weather(df, self.weather), self.public_holidays
        )

    def with_wide_context(self, df: DataFrame) -> DataFrame:
        """Join extended weather (including rain, snow and flags), public holidays and observances by date."""
        weather = self.weather.withColumnRenamed("max_temp", "temp_high")
        enriched = context.with_weather(
            df, weather, [*WIDE_WEATHER, *context.COMMON_FLAGS]
        )
        return context.with_holiday(enriched, self.holidays)

"""Streaming jobs that incrementally update their results as trips arrive.

None of these jobs uses a watermark. Trips can arrive months late and some have timestamps years in the future,
so a watermark would either drop trips or finalize hourly windows early. State stays small without one because
it holds aggregates, which grow with the number of zones and time periods rather than with trip volume.

Each job stores its checkpoint alongside its results. When restarted with the same output directory, it resumes
without losing or duplicating trips. It rejects a directory already used by a different job or study.
"""

from abc import ABC, abstractmethod

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, date_add, desc, explode
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType, StructField, StructType

from fareloom.functions.clock import start_of_day
from fareloom.ml.evaluation import error_metrics
from fareloom.ml.least_squares import LeastSquares
from fareloom.operators import cells, cleaning
from fareloom.operators.cells import ROUTE, ROUTE_PERIOD, TRIP_TOTAL_COLUMNS, ZONE_HOUR
from fareloom.operators.context import CORE_WEATHER
from fareloom.operators.ranking import top_k
from fareloom.operators.sampling import TRAIN, filter_splits
from fareloom.operators.zones import filter_named_routes
from fareloom.plans.data import TripData
from fareloom.session import create_local_df
from fareloom.sources import trip_files
from fareloom.sources.monthly_table import (
    MonthlyTable,
    month_key,
    collect_month_keys,
    previous_month,
)
from fareloom.sources.output import OutputFolder
from fareloom.sources.schemas import LOCATIONS, PICKUP_TIME, TRIPS_SCHEMA
from fareloom.sources.storage import materialize, temporary_tables
from fareloom.sources.text_lines import number_lines


class StreamingJob(ABC):
    """Base class for a streaming query and its output table. ``data`` provides the static tables."""

    # Output subdirectory for the result table.
    RESULT: str

    def __init__(self, data: TripData, out: OutputFolder) -> None:
        self.data = data
        self.out = out
        out.reserve_for(type(self).__name__, data.study)

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._checkpointed(stream).trigger(processingTime=interval).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the currently stored result."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and configure its sink."""

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        # A new checkpoint restarts batch IDs at 0, so new batches would be mistaken for already committed ones.
        if self.out.exists(self.RESULT) and not self.out.exists("checkpoint"):
            raise FileNotFoundError(
                f"{self.out.root} holds a result without its checkpoint; use a new folder"
            )
        return self._writer(stream).option(
            "checkpointLocation", self.out.path("checkpoint")
        )


class IncrementalMergeJob(StreamingJob):
    """A job that merges each micro-batch's totals into a table, committing the batch ID together with the data."""

    def __init__(self, data: TripData, out: OutputFolder) -> None:
        super().__init__(data, out)
        self.table = self._open_table(
            self._totals(create_local_df(data.spark, [], TRIPS_SCHEMA))
        )

    def add_batch(self, trips: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's totals. Idempotent: already committed batches are skipped."""
        if str(batch_id) not in self.table.batches:
            with temporary_tables(trips.sparkSession):
                self._merge(str(batch_id), materialize(self._totals(trips), "changes"))

    @abstractmethod
    def _totals(self, trips: DataFrame) -> DataFrame:
        """Aggregate trips into additive totals."""

    @abstractmethod
    def _open_table(self, totals: DataFrame) -> MonthlyTable:
        """Open the target table, deriving its schema from ``totals``."""

    @abstractmethod
    def _merge(self, batch_id: str, batch_totals: DataFrame) -> None:
        """Commit a micro-batch's totals to the table."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add_batch)


class ZoneHourDemand(IncrementalMergeJob):
    """Maintain demand, mean fare and revenue per zone and hour."""

    RESULT = "zone_hours"
    _TOTALS = ("demand", "total_fares", "total_revenue")

    def current(self) -> DataFrame:
        return self.table.read().selectExpr(
            *ZONE_HOUR, "demand", "total_fares / demand AS avg_fare", "total_revenue"
        )

    def _totals(self, trips: DataFrame) -> DataFrame:
        return cells.zone_hours(self.data.with_trips(trips).valid_trips).select(
            *ZONE_HOUR, *self._TOTALS
        )

    def _open_table(self, totals: DataFrame) -> MonthlyTable:
        return MonthlyTable(
            self.out.subfolder(self.RESULT), totals.schema, "pickup_hour"
        )

    def _merge(self, batch_id: str, batch_totals: DataFrame) -> None:
        self.table.upsert(
            batch_id,
            batch_totals,
            lambda df: cells.roll_up(df, ZONE_HOUR, self._TOTALS),
        )


class RouteFeatures(IncrementalMergeJob):
    """Maintain the demand model's feature table. A late trip updates its aggregate and the next day's lag features."""

    RESULT = "route_features"
    _FEATURES = ("avg_fare_amount", *CORE_WEATHER, "holiday", "lag_demand", "lag_fare")

    def current(self) -> DataFrame:
        return self.table.read().select(
            *ROUTE_PERIOD, "total_ride_count", *self._FEATURES
        )

    def _totals(self, trips: DataFrame) -> DataFrame:
        return self.data.with_trips(trips).route_totals()

    def _open_table(self, totals: DataFrame) -> MonthlyTable:
        return MonthlyTable(
            self.out.subfolder(self.RESULT),
            self._with_features(totals).schema,
            "pickup_date",
        )

    def _merge(self, batch_id: str, batch_totals: DataFrame) -> None:
        # Previous-day lag features cross month boundaries, so adjacent month partitions are included.
        affected_days = batch_totals.select(
            explode(array("pickup_date", date_add("pickup_date", 1))).alias("day")
        )
        affected_months = collect_month_keys(affected_days, "day")
        existing_totals = self.table.read(
            affected_months | set(map(previous_month, affected_months))
        ).select(*batch_totals.columns)
        merged = self._with_features(
            cells.roll_up_by_route(existing_totals.unionByName(batch_totals))
        )
        self.table.replace_months(
            batch_id, merged.filter(month_key("pickup_date").isin(affected_months))
        )

    def _with_features(self, totals: DataFrame) -> DataFrame:
        # Reload the weather table for each micro-batch, since it grows while the stream is running.
        latest_data = TripData(self.data.spark, self.data.data_dir, self.data.study)
        enriched_totals = latest_data.with_day_context(
            cells.with_previous_day_lags(cells.with_means(totals))
        )
        return enriched_totals.select(
            *ROUTE_PERIOD, *TRIP_TOTAL_COLUMNS, *self._FEATURES
        )


class TopRoutes(StreamingJob):
    """Track the busiest routes. Counts are kept in Spark's state store, and each micro-batch publishes a snapshot."""

    RESULT = "top_routes"
    _SCHEMA = "place int, pickup_zone string, dropoff_zone string, demand bigint"
    _KEPT_LISTS = 10

    def __init__(self, data: TripData, out: OutputFolder, size: int = 20) -> None:
        super().__init__(data, out)
        self.size = size

    def current(self) -> DataFrame:
        snapshots = (
            f"{self.RESULT}/{batch_dir}"
            for batch_dir in reversed(self.out.children(self.RESULT))
        )
        latest = next(filter(self.out.is_finished, snapshots), None)
        return (
            self.out.read_table(latest, self._SCHEMA)
            if latest
            else create_local_df(self.data.spark, [], self._SCHEMA)
        )

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        self.out.write_table(
            f"{self.RESULT}/{batch_id:010d}",
            top_k(counts, self.size, [desc("demand"), *ROUTE]),
        )
        for expired_snapshot in self.out.claimed(self.RESULT)[: -self._KEPT_LISTS]:
            self.out.discard(expired_snapshot)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trips = filter_named_routes(self.data.with_trips(stream).borough_trips)
        counts = trips.groupBy(*ROUTE).agg(count("*").alias("demand"))
        return counts.writeStream.outputMode("complete").foreachBatch(self._publish)


class FareScoring(StreamingJob):
    """Score trips on or after the cutoff with a saved linear fare model and report daily error metrics.

    The model is trained on the stored trips before the cutoff during the first run and is never retrained.
    """

    RESULT = "predictions"
    _SCHEMA = StructType(
        [
            *(TRIPS_SCHEMA[name] for name in (PICKUP_TIME, *LOCATIONS, "fare_amount")),
            StructField("prediction", DoubleType()),
        ]
    )

    def current(self) -> DataFrame:
        metrics = error_metrics("fare_amount", "prediction")
        predictions = self.out.read_table(self.RESULT, self._SCHEMA)
        return predictions.groupBy(
            col(PICKUP_TIME).cast("date").alias("pickup_date")
        ).agg(
            count("*").alias("trip_count"),
            avg("fare_amount").alias("avg_fare"),
            avg("prediction").alias("avg_predicted_fare"),
            metrics["mae"].alias("mae"),
            metrics["rmse"].alias("rmse"),
        )

    def _train(self) -> None:
        pipeline = Pipeline(
            stages=[
                LeastSquares(["trip_distance", "trip_duration_minutes"], "fare_amount")
            ]
        )
        self.out.save_model(
            "model", pipeline.fit(filter_splits(self.data.model_trips, TRAIN))
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        self.out.once("model", self._train)
        trips_to_score = cleaning.model_trips(stream).filter(
            col(PICKUP_TIME) >= start_of_day(self.data.study.cutoff)
        )
        predictions = (
            self.out.load_model("model")
            .transform(trips_to_score)
            .select(*self._SCHEMA.names)
        )
        return predictions.writeStream.format("parquet").option(
            "path", self.out.path(self.RESULT)
        )


class CleanTripLog(StreamingJob):
    """Ingest CSV files into a table of cleaned trips, quarantining malformed lines in ``rejected_lines``.

    The input stream is either raw text from the files under ``csv_dir`` or lines that are already numbered.
    Output is partitioned by batch ID, so a retried micro-batch overwrites its own partitions.
    """

    RESULT = "clean_trips"
    _SCHEMA = (
        f"file_name string, line_no bigint, {PICKUP_TIME} timestamp_ntz, time_of_day string, "
        "pickup_zone string, dropoff_zone string, trip_distance double, fare_amount double"
    )
    _COLUMNS = (
        *trip_files.LINE_KEY,
        PICKUP_TIME,
        "time_of_day",
        *ROUTE,
        "trip_distance",
        "fare_amount",
    )

    def __init__(
        self, data: TripData, out: OutputFolder, csv_dir: str | None = None
    ) -> None:
        super().__init__(data, out)
        self.csv_dir = csv_dir

    def current(self) -> DataFrame:
        return self.out.read_table(self.RESULT, self._SCHEMA).select(*self._COLUMNS)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the cleaned trips and rejected lines from a micro-batch of complete files."""
        with temporary_tables(batch_df.sparkSession):
            lines = (
                batch_df
                if self.csv_dir is None
                else number_lines(batch_df, self.csv_dir)
            )
            parsed_lines = materialize(trip_files.parse_lines(lines), "parsed-lines")
            clean_trips = self.data.with_trips(
                trip_files.accepted_trips(parsed_lines)
            ).borough_trips
            self.out.write_table(
                f"{self.RESULT}/batch={batch_id}", clean_trips.select(*self._COLUMNS)
            )
            self.out.write_table(
                f"rejected_lines/batch={batch_id}",
                trip_files.rejected_lines(parsed_lines),
            )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.add_batch)

"""Ingestion jobs for raw trip files and saved weather responses."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from fareloom.operators.cells import aggregate_trips
from fareloom.operators.series import interpolate
from fareloom.plans.data import TripData
from fareloom.session import create_local_df
from fareloom.sources import lookups, trip_files, weather_json
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.output import OutputFolder
from fareloom.sources.schemas import TABLE_SCHEMAS
from fareloom.sources.storage import materialize, temporary_tables
from fareloom.sources.text_lines import steady_scans
from fareloom.study import Study

HOURLY_GRAIN = ("pickup_date", "time_of_day", "pickup_dow", "pickup_hr")


def ingest_trip_files(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load monthly CSV files with differing headers into a typed trip table, and return that table.

    Reads from ``csv_dir`` if given, otherwise from the ``trip_lines`` table. Each month in the study's
    range must have a file. Malformed lines are quarantined with their file, line number and reason.
    Reloading a month overwrites only that month.
    """
    with temporary_tables(spark), steady_scans(spark):
        parsed = trip_files.parse_lines(
            TripData(spark, data_dir, study).delivered_lines(csv_dir)
        )
        stored = trip_files.load_months(
            parsed, OutputFolder.for_job(spark, out_dir, "ingest_trip_files")
        )
    return trip_files.accepted_trips(stored)


def aggregate_trip_files(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    keys: Sequence[str] = HOURLY_GRAIN,
    csv_dir: str | None = None,
) -> DataFrame:
    """Aggregate ride count, mean fare and total distance by ``keys``, directly from the CSV files.

    ``keys`` can be any clean trip columns. If they include ``pickup_date``, weather and holidays are joined.
    """
    data = TripData(spark, data_dir, study)
    trips = trip_files.accepted_trips(
        trip_files.parse_lines(data.delivered_lines(csv_dir, numbered=False))
    )
    aggregates = aggregate_trips(data.with_trips(trips).borough_trips, keys)
    aggregates = aggregates.select(
        *keys, "total_ride_count", "avg_fare_amount", "total_trip_distance"
    )
    return data.with_day_context(aggregates) if "pickup_date" in keys else aggregates


def trip_file_audit(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    csv_dir: str | None = None,
) -> DataFrame:
    """Check each source file for missing columns, malformed lines and trips outside the file's month."""
    lines = TripData(spark, data_dir, study).delivered_lines(csv_dir, numbered=False)
    return trip_files.audit_files(lines, header_repeats=csv_dir is not None)


def ingest_weather_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert saved weather responses into a table with one typed row per station and day.

    The most recently fetched record is kept, so loads are idempotent and independent of order or batching.
    Malformed payloads are quarantined once per ``payload_id``.
    """
    out = OutputFolder.for_job(spark, out_dir, "ingest_weather_json")
    load_id = f"load-{uuid.uuid4().hex}"
    with temporary_tables(spark):
        payloads = TripData(spark, data_dir).table("weather_payloads")
        parsed = materialize(weather_json.parse_payloads(payloads), "records")
        quarantined_ids = out.read_table(
            "unreadable_payloads", "payload_id bigint"
        ).select("payload_id")
        malformed = weather_json.unreadable_payloads(parsed).join(
            quarantined_ids, "payload_id", "left_anti"
        )
        out.write_table(f"unreadable_payloads/load={load_id}", malformed)

        records = weather_json.cast_records(
            weather_json.get_valid_daily_records(parsed)
        )
        table = MonthlyTable(
            out.subfolder("station_weather"), records.schema, "weather_date"
        )
        table.upsert(load_id, records, weather_json.latest_records)
    return table.read().drop("fetched_at", "position")


def station_wind_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily maximum wind speed per station, with gaps linearly interpolated and flagged ``was_filled``."""
    parsed = weather_json.parse_payloads(
        TripData(spark, data_dir).table("weather_payloads")
    )
    records = weather_json.cast_records(weather_json.get_valid_daily_records(parsed))
    winds = records.selectExpr(
        *weather_json.STATION_DAY_KEY,
        *weather_json.RECENCY_ORDER,
        "max_wind_speed AS reported",
    )
    filled = interpolate(
        weather_json.latest_records(winds),
        ["station"],
        "weather_date",
        "reported",
        "max_wind_speed",
    )
    was_filled = isnull("reported") & isnotnull("max_wind_speed")
    return filled.select(
        *weather_json.STATION_DAY_KEY, "max_wind_speed", was_filled.alias("was_filled")
    )


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's cleaned daily weather measurements and flags, as joined by the trip jobs."""
    return TripData(spark, data_dir).weather


def import_raw_files(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str,
    zone_csv: str,
    weather_path: str,
    station: str,
    holiday_csv: str | None = None,
    study: Study = Study(),
) -> None:
    """Build a data directory from trip CSV files, a zone lookup file and saved weather responses.

    The provider and rate code lookups default to New York's unless they already exist in the directory.
    """
    out = OutputFolder(spark, data_dir)
    responses = weather_json.parse_payloads(
        weather_json.read_response_files(spark, weather_path)
    )
    reports = weather_json.get_latest_station_reports(
        weather_json.get_valid_daily_records(responses), station
    )
    out.write_table("zones.parquet", lookups.read_zone_csv(spark, zone_csv))
    out.write_table("holidays.parquet", lookups.read_holidays(spark, holiday_csv))
    out.write_table("weather_reports.parquet", reports)
    for name, codes in (
        ("providers", lookups.NEW_YORK_PROVIDERS),
        ("rate_codes", lookups.NEW_YORK_RATE_CODES),
    ):
        if not out.exists(f"{name}.parquet"):
            out.write_table(
                f"{name}.parquet",
                create_local_df(spark, codes.items(), TABLE_SCHEMAS[name]),
            )
    ingest_trip_files(spark, data_dir, study, out_dir=data_dir, csv_dir=csv_dir)

"""Parse saved weather API responses into one typed row per station and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from fareloom.functions import parsing
from fareloom.operators.context import WEATHER_FIELDS
from fareloom.sources.schemas import WEATHER_REPORTS_SCHEMA, string_struct

STATION_DAY_KEY = ("station", "weather_date")

# Ordering columns for deduplicating records with the same station and day, highest priority first.
RECENCY_ORDER = ("fetched_at", "payload_id", "position")

# Keep records as strings until the response is exploded, so one malformed record cannot invalidate the others.
RESPONSE_SCHEMA = "results array<string>"
RECORD_SCHEMA = string_struct("station", "valid", *WEATHER_FIELDS.values(), "wxcodes")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file or directory as raw payloads, using each file's modification time as its fetch time."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("payload_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("payload"),
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Return a row of string fields per record. A malformed payload yields one row with its text and a ``reason``."""
    # The JSON parser stops after the first value. Wrap the payload in an array to detect trailing content.
    wrapped_payload = concat(lit("["), "payload", lit("]"))
    responses = payloads.withColumn(
        "parsed",
        from_json(
            wrapped_payload, f"array<struct<{RESPONSE_SCHEMA}>>", _STRICT_JSON_OPTIONS
        ),
    )
    results = when(array_size("parsed") == 1, get("parsed", 0)["results"])
    is_blank = ~col("payload").rlike(r"\S").eqNullSafe(True)
    reason = (
        when(is_blank, "empty")
        .when(isnull(json_array_length(wrapped_payload)), "malformed JSON")
        .otherwise("no results array")
    )
    flagged_responses = responses.withColumns(
        {
            "reason": when(results.isNull(), reason),
            "payload": when(results.isNull(), col("payload")),
        }
    )
    raw_records = flagged_responses.select(
        *payloads.columns, "reason", posexplode_outer(results).alias("position", "text")
    )
    # Use a generator so the JSON is parsed once; downstream filters would otherwise reparse it for each field.
    return raw_records.select(
        *RECENCY_ORDER,
        "reason",
        "payload",
        inline(array(from_json("text", RECORD_SCHEMA))),
    )


def unreadable_payloads(parsed_records: DataFrame) -> DataFrame:
    """Return the payloads that failed to parse, with the rejection reason."""
    return parsed_records.filter(isnotnull("reason")).select(
        "payload_id", "fetched_at", "reason", "payload"
    )


def get_valid_daily_records(parsed_records: DataFrame) -> DataFrame:
    """Return the records with a non-null station and a valid date. Measurements remain strings."""
    daily_records = parsed_records.withColumn(
        "weather_date", parsing.iso_date(col("valid"))
    ).drop("valid", "reason", "payload")
    return daily_records.filter(isnotnull("station") & isnotnull("weather_date"))


def cast_records(records: DataFrame) -> DataFrame:
    """Cast daily measurements to numeric columns with their canonical names."""
    measurements = [
        parsing.weather_measure(col(field), exponent=True).alias(name)
        for name, field in WEATHER_FIELDS.items()
    ]
    return records.select(*STATION_DAY_KEY, *RECENCY_ORDER, *measurements, "wxcodes")


def latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate by station and day, keeping all fields of the latest record.

    Using ``max_by`` allows partial aggregation before the shuffle and gives the same result regardless
    of the order in which batches are processed.
    """
    non_key_columns = [name for name in records.columns if name not in STATION_DAY_KEY]
    latest_record = max_by(struct(*non_key_columns), struct(*RECENCY_ORDER)).alias(
        "winner"
    )
    return (
        records.groupBy(*STATION_DAY_KEY)
        .agg(latest_record)
        .select(*STATION_DAY_KEY, "winner.*")
    )


def get_latest_station_reports(records: DataFrame, station: str) -> DataFrame:
    """Return a station's latest record for each day, using the ``weather_reports`` table schema."""
    latest = latest_records(records.filter(col("station") == station))
    return latest.withColumn("valid_on", col("weather_date").cast("string")).select(
        *WEATHER_REPORTS_SCHEMA.names
    )

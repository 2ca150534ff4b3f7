"""Explicit schemas for all input tables. Schema inference is not used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
LOCATIONS = ("pulocationid", "dolocationid")


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def string_struct(*names: str) -> StructType:
    """Build a schema with a string field for each name."""
    return _struct(**dict.fromkeys(names, StringType()))


# Expected columns of a source trip file, with one row per meter record.
METER_RECORD_SCHEMA = _struct(
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=DoubleType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    airport_fee=DoubleType(),
)

TRIPS_SCHEMA = StructType(
    [*METER_RECORD_SCHEMA, StructField("file_month", IntegerType())]
)
TRIP_LINES_SCHEMA = _struct(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
ZONES_SCHEMA = _struct(
    locationid=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
)
ZONE_SHAPES_SCHEMA = _struct(
    shape_id=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    shape_wkb=BinaryType(),
)
WEATHER_REPORTS_SCHEMA = string_struct(
    "valid_on",
    "station",
    "high",
    "precip",
    "snow",
    "max_smph",
    "gust_smph",
    "cloud_ss",
    "wxcodes",
)
WEATHER_PAYLOADS_SCHEMA = _struct(
    payload_id=LongType(), fetched_at=TimestampNTZType(), payload=StringType()
)
HOLIDAYS_SCHEMA = string_struct("holiday_date", "holiday", "holiday_type")
PROVIDERS_SCHEMA = _struct(vendorid=LongType(), vendor_name=StringType())
RATE_CODES_SCHEMA = _struct(ratecodeid=LongType(), rate_name=StringType())

TABLE_SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "trip_lines": TRIP_LINES_SCHEMA,
    "zones": ZONES_SCHEMA,
    "zone_shapes": ZONE_SHAPES_SCHEMA,
    "weather_reports": WEATHER_REPORTS_SCHEMA,
    "weather_payloads": WEATHER_PAYLOADS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
    "rate_codes": RATE_CODES_SCHEMA,
}

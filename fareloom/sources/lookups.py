"""Reference data: the zone lookup, the holiday calendar and code-to-name mappings."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.session import create_local_df
from fareloom.sources.schemas import HOLIDAYS_SCHEMA

# New York holidays and observances in 2024: date (dd/MM/yyyy), name and type.
NEW_YORK_HOLIDAYS_2024 = (
    ("01/01/2024", "New Year's Day", "National"),
    ("15/01/2024", "Martin Luther King Jr. Day", "National"),
    ("12/02/2024", "Lincoln's Birthday", "Government"),
    ("19/02/2024", "Washington's Birthday", "Regional"),
    ("31/03/2024", "Easter Sunday", "Not a holiday"),
    ("12/05/2024", "Mother's Day", "Not a holiday"),
    ("27/05/2024", "Memorial Day", "National"),
    ("16/06/2024", "Father's Day", "Not a holiday"),
    ("19/06/2024", "Juneteenth", "Regional"),
    ("04/07/2024", "Independence Day", "National"),
    ("02/09/2024", "Labor Day", "National"),
    ("14/10/2024", "Columbus Day", "Regional"),
    ("05/11/2024", "Election Day", "Government"),
    ("11/11/2024", "Veterans Day", "Regional"),
    ("28/11/2024", "Thanksgiving", "National"),
    ("25/12/2024", "Christmas Day", "National"),
)

# Provider and rate codes used in New York's public trip records.
NEW_YORK_PROVIDERS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
NEW_YORK_RATE_CODES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group Ride",
    99: "Null/unknown",
}


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with the header LocationID, Borough, Zone, service_zone into the ``zones`` schema."""
    zones = spark.read.csv(path, header=True, escape='"').selectExpr(
        "try_cast(LocationID AS bigint) AS locationid",
        "Borough AS borough",
        "Zone AS zone_name",
        "service_zone",
    )
    return zones.filter("locationid IS NOT NULL")


def read_holidays(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a CSV with the ``holidays`` columns, defaulting to the 2024 New York calendar if no path is given."""
    if path is None:
        return create_local_df(spark, NEW_YORK_HOLIDAYS_2024, HOLIDAYS_SCHEMA)
    return spark.read.csv(path, header=True, escape='"').select(*HOLIDAYS_SCHEMA.names)

"""Zone lookup joins and filters for pickup and dropoff locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, nullif, when

from fareloom.functions.labels import is_airport
from fareloom.operators.joins import join_lookup

# Placeholder for missing string values in the zone lookup.
MISSING_TEXT = "N/A"


def clean_zones(zones: DataFrame) -> DataFrame:
    """Replace the zone lookup's missing-value placeholder with null."""
    string_cols = ("borough", "zone_name", "service_zone")
    return zones.select(
        "locationid",
        *(nullif(name, lit(MISSING_TEXT)).alias(name) for name in string_cols),
    )


def filter_by_borough(zones: DataFrame, borough: str) -> DataFrame:
    """Filter zones or zone geometries to the given borough."""
    return zones.filter(col("borough") == borough)


def get_pickup_zones(zones: DataFrame, borough: str) -> DataFrame:
    """Return a borough's zones with columns renamed for the pickup join."""
    return filter_by_borough(zones, borough).selectExpr(
        "locationid AS pulocationid",
        "zone_name AS pickup_zone",
        "service_zone AS pickup_service_zone",
    )


def filter_by_pickup_borough(
    trips: DataFrame, zones: DataFrame, borough: str
) -> DataFrame:
    """Keep trips that start in the given borough and add the pickup zone columns."""
    return join_lookup(trips, get_pickup_zones(zones, borough), "pulocationid", "inner")


def with_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the dropoff zone columns for any borough. Unmatched location IDs get nulls."""
    dropoff_zones = zones.selectExpr(
        "locationid AS dolocationid",
        "borough AS dropoff_borough",
        "zone_name AS dropoff_zone",
        "service_zone AS dropoff_service_zone",
    )
    return join_lookup(trips, dropoff_zones, "dolocationid")


def _is_borough_or_airport_dropoff(borough: str) -> Column:
    return (col("dropoff_borough") == borough) | is_airport(col("dropoff_zone"))


def collapse_dropoffs(trips: DataFrame, borough: str) -> DataFrame:
    """Relabel non-airport dropoff zones outside the borough as 'Outside <borough>'."""
    zone_name = when(
        _is_borough_or_airport_dropoff(borough), col("dropoff_zone")
    ).otherwise(f"Outside {borough}")
    return trips.withColumn("dropoff_zone", zone_name)


def collapse_dropoff_ids(trips: DataFrame, borough: str) -> DataFrame:
    """Set non-airport dropoff IDs outside the borough to null, which is later labelled 'Outside <borough>'."""
    return trips.withColumn(
        "dolocationid",
        when(_is_borough_or_airport_dropoff(borough), col("dolocationid")),
    )


def filter_named_routes(trips: DataFrame) -> DataFrame:
    """Keep rows with non-null pickup and dropoff zone names."""
    return trips.filter(isnotnull("pickup_zone") & isnotnull("dropoff_zone"))

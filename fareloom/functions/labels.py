"""Human-readable labels for codes, zones and routes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    map_from_arrays,
    replace,
    try_element_at,
    when,
)

# Payment type codes recorded by the taximeter.
PAYMENT_LABELS = {
    0: "Flex Fare",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Sentinel holiday name for non-holidays.
NO_HOLIDAY = "None"

# Placeholder for a missing route origin or destination.
UNKNOWN_LOCATION = "nan"


def payment_label(code: Column) -> Column:
    """Map a payment code to its label, or null if the code is undefined."""
    label_map = map_from_arrays(
        lit(list(PAYMENT_LABELS)), lit(list(PAYMENT_LABELS.values()))
    )
    return try_element_at(label_map.cast("map<bigint,string>"), code)


def yes_no(flag: Column) -> Column:
    """Convert exactly 'Y' to true and exactly 'N' to false; anything else becomes null."""
    return when(flag == "Y", True).when(flag == "N", False)


def is_airport(zone_name: Column) -> Column:
    """Check whether a zone name ends with 'Airport'; false for a null name."""
    return coalesce(zone_name.endswith("Airport"), lit(False))


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """Format a route as '<origin> to <destination>'."""
    return concat_ws(
        " to ",
        *(
            coalesce(location, lit(UNKNOWN_LOCATION))
            for location in (origin, destination)
        )
    )


def one_word_per_line(label: Column) -> Column:
    """Replace spaces with newlines so that a label fits on a bar chart axis."""
    return replace(label, lit(" "), lit("\n"))


def holiday_flag(holiday: Column) -> Column:
    """Return 1 for a named holiday, otherwise 0."""
    return (holiday != NO_HOLIDAY).cast("int")

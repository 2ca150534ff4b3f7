"""Strict string parsers. Each returns null for malformed input instead of raising an error.

Spark's casts alone are too lenient for raw input files: they trim whitespace and accept '1d', 'Infinity' or a
bare year. The format is therefore validated first, and the cast only has to reject dates like 30 February.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, when

_DECIMAL = r"-?(?:\d+\.?\d*|\.\d+)"
_ISO_DATE = r"\d{4}-\d\d-\d\d"

# Marker used in weather reports for a trace amount (too small to measure).
TRACE_MARKER = "T"


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and decimal point as a double."""
    return _cast_matching(text, _DECIMAL, "double")


def whole_number(text: Column) -> Column:
    """Parse an integer, including exported forms like '2.0', without an intermediate cast to double."""
    return when(
        text.rlike(r"\A-?\d+(?:\.0*)?\z"),
        substring_index(text, ".", 1).try_cast("bigint"),
    )


def wall_clock(text: Column) -> Column:
    """Parse a valid 'yyyy-MM-dd HH:mm:ss' timestamp as ``timestamp_ntz``."""
    return _cast_matching(text, rf"{_ISO_DATE} \d\d:\d\d:\d\d", "timestamp_ntz")


def iso_date(text: Column) -> Column:
    """Parse a valid 'yyyy-MM-dd' date."""
    return _cast_matching(text, _ISO_DATE, "date")


def day_first_date(text: Column) -> Column:
    """Parse a valid 'dd/MM/yyyy' date."""
    pattern = r"\A(\d\d)/(\d\d)/(\d{4})\z"
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$3-$2-$1").try_cast("date")
    )


def weather_measure(text: Column, *, exponent: bool = False) -> Column:
    """Parse a weather measurement. Trace amounts become 0; 'M' (missing) and other non-numeric values become null.

    Set ``exponent`` to accept scientific notation from JSON numbers, where 0.0001 may be written as 1.0E-4.
    """
    pattern = rf"{_DECIMAL}(?:[eE][-+]?\d+)?" if exponent else _DECIMAL
    return when(text == TRACE_MARKER, 0.0).otherwise(
        _cast_matching(text, pattern, "double")
    )

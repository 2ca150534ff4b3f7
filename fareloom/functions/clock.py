"""Calendar and time-of-day expressions over wall-clock (``timestamp_ntz``) values.

None of them depends on the session time zone. ``date_trunc`` and ``timestampdiff`` do, because they
convert to a zoned timestamp first, which shifts times that fall in a daylight-saving gap.
"""

from bisect import bisect_right
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    get,
    lit,
    make_date,
    make_dt_interval,
    nullif,
    sequence,
    unix_date,
    weekofyear,
    when,
)

# The five time bands in chronological order, mapped to their start hours.
TIME_BANDS = {
    "Late Night": 0,
    "Morning Rush": 6,
    "Midday": 10,
    "Evening Rush": 16,
    "Evening": 20,
}

# The four coarser day parts used by the trip-level models, indexed by code.
DAY_PARTS = ("morning rush", "afternoon", "evening", "night")

# English names, starting from Monday and January.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def _lookup_by_index(values: Iterable[str | int], index: Column) -> Column:
    return get(expr(f"array({', '.join(map(repr, values))})"), index)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def is_in_year(timestamp: Column, year: int) -> Column:
    """Check whether a timestamp falls in ``year``, using a range predicate to avoid per-row calendar arithmetic."""
    return (timestamp >= start_of_day(date(year, 1, 1))) & (
        timestamp < start_of_day(date(year + 1, 1, 1))
    )


def days_of_year(year: int) -> Column:
    """Return an array of all dates in ``year``."""
    return sequence(
        make_date(lit(year), lit(1), lit(1)), make_date(lit(year), lit(12), lit(31))
    )


def date_parts(day: Column) -> dict[str, Column]:
    """Return the month, ISO week and weekday (Monday = 0) of a pickup date, keyed by column name."""
    return {
        "pickup_month": F.month(day),
        "pickup_week": weekofyear(day),
        "pickup_dow": F.weekday(day),
    }


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Combine a date and an hour into a ``timestamp_ntz`` at the start of that hour."""
    return day.cast("timestamp_ntz") + make_dt_interval(hours=hour)


def epoch_hour(timestamp: Column) -> Column:
    """Return whole wall-clock hours since the Unix epoch, for use in time-based windows."""
    return unix_date(timestamp.cast("date")) * HOURS_PER_DAY + F.hour(timestamp)


def minutes_between(start: Column, end: Column) -> Column:
    """Return fractional wall-clock minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    seconds = (end - start).cast("decimal(18,6)").cast("double")
    return seconds / 60


def time_band_index(hour: Column) -> Column:
    """Map an hour to its time band index (0-4)."""
    return _lookup_by_index(
        [bisect_right(list(TIME_BANDS.values()), h) - 1 for h in range(HOURS_PER_DAY)],
        hour,
    )


def time_band_name(index: Column) -> Column:
    """Map a time band index to its name."""
    return _lookup_by_index(TIME_BANDS, index)


def time_band(hour: Column) -> Column:
    """Map an hour to its time band name."""
    return time_band_name(time_band_index(hour))


def band_rank(band: Column) -> Column:
    """Map a time band name to its zero-based chronological index."""
    position = array_position(lit(list(TIME_BANDS)), band)
    return (nullif(position, lit(0)) - 1).cast("int")


def day_part_code(hour: Column) -> Column:
    """Map an hour to its day part code: 0 for 5-11, 1 for 12-16, 2 for 17-20 and 3 for night hours."""
    return (
        when((hour < 5) | (hour > 20), 3)
        .when(hour < 12, 0)
        .when(hour < 17, 1)
        .when(hour < 21, 2)
    )


def day_part_name(code: Column) -> Column:
    """Map a day part code to its name."""
    return _lookup_by_index(DAY_PARTS, code)


def weekend_flag(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(timestamp) >= 5).cast("int")


def day_type(is_weekend: Column) -> Column:
    """Map a weekend flag to 'Weekday' or 'Weekend'."""
    return _lookup_by_index(("Weekday", "Weekend"), is_weekend)


def day_name(weekday: Column) -> Column:
    """Map a weekday number (Monday = 0) to its full name."""
    return _lookup_by_index(DAY_NAMES, weekday)


def short_day_name(weekday: Column) -> Column:
    """Map a weekday number (Monday = 0) to its three-letter abbreviation."""
    return _lookup_by_index([name[:3] for name in DAY_NAMES], weekday)


def month_name(month: Column) -> Column:
    """Map a month number (January = 1) to its three-letter abbreviation."""
    return _lookup_by_index(MONTH_NAMES, month - 1)

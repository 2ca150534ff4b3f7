"""Clean daily weather and holiday data and join it by pickup date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from fareloom.functions import parsing
from fareloom.functions.labels import NO_HOLIDAY
from fareloom.operators.joins import join_lookup
from fareloom.operators.series import interpolate

# Maps each measure to its source field in the weather reports.
WEATHER_FIELDS = {
    "max_temp": "high",
    "max_wind_speed": "max_smph",
    "gust_speed": "gust_smph",
    "cloud_coverage": "cloud_ss",
    "precip": "precip",
    "snow": "snow",
}

# Maps each weather condition to its code in a daily report's 'wxcodes' field.
WEATHER_CODES = {
    "fog": "1",
    "low_vis": "2",
    "thunder": "3",
    "ice": "4",
    "hail": "5",
    "freezing_rain": "6",
    "duststorm": "7",
    "haze": "8",
    "blowing_snow": "9",
    "tornado": "X",
}

# Conditions that occur often enough to be useful as model features.
COMMON_FLAGS = ("fog", "low_vis", "thunder", "hail", "freezing_rain", "haze")

# Measures used by the route table and its models.
CORE_WEATHER = ("max_temp", "max_wind_speed", "cloud_coverage")

# Holiday type for observances that are still working days.
NON_HOLIDAY_TYPE = "Not a holiday"


def clean_weather(
    reports_df: DataFrame, flags: Sequence[str] = COMMON_FLAGS
) -> DataFrame:
    """Parse daily text reports into numeric measures and flags, and interpolate missing wind speeds.

    The city has one report per day, so its full history is small enough for an unpartitioned window.
    """
    parsed_df = reports_df.select(
        parsing.iso_date(col("valid_on")).alias("weather_date"),
        *(
            parsing.weather_measure(col(field)).alias(name)
            for name, field in WEATHER_FIELDS.items()
        ),
        *(
            col("wxcodes").contains(WEATHER_CODES[flag]).eqNullSafe(True).alias(flag)
            for flag in flags
        ),
    )
    daily_df = parsed_df.filter(isnotnull("weather_date")).withColumnRenamed(
        "max_wind_speed", "reported_wind"
    )
    filled_df = interpolate(
        daily_df, [], "weather_date", "reported_wind", "max_wind_speed"
    )
    measures = [
        "max_temp",
        "reported_wind",
        "max_wind_speed",
        "gust_speed",
        "cloud_coverage",
        "precip",
        "snow",
    ]
    return filled_df.select("weather_date", *measures, *flags)


def clean_holidays(calendar_df: DataFrame) -> DataFrame:
    """Parse the holiday dates and drop rows whose date cannot be parsed."""
    parsed_df = calendar_df.withColumn(
        "holiday_date", parsing.day_first_date(col("holiday_date"))
    )
    return parsed_df.filter(isnotnull("holiday_date"))


def public_holidays(holidays_df: DataFrame) -> DataFrame:
    """Return public holidays, excluding observances that are working days."""
    return holidays_df.filter(col("holiday_type") != NON_HOLIDAY_TYPE)


def with_weather(
    df: DataFrame,
    weather_df: DataFrame,
    columns: Sequence[str] = CORE_WEATHER,
    how: str = "left",
) -> DataFrame:
    """Join weather columns on ``pickup_date``; by default they are null on days without a report."""
    return join_lookup(
        df,
        weather_df.selectExpr("weather_date AS pickup_date", *columns),
        "pickup_date",
        how,
    )


def with_holiday(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add the holiday name for each row's ``pickup_date``, or 'None'."""
    holiday_names_df = holidays_df.selectExpr("holiday_date AS pickup_date", "holiday")
    return join_lookup(df, holiday_names_df, "pickup_date").fillna(
        {"holiday": NO_HOLIDAY}
    )

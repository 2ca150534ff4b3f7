from datetime import date, datetime

from pyspark.sql.functions import array, hour, lit

from fareloom.functions import clock, labels, numbers, parsing
from tests.messy_data import NAN
from tests.support import evaluate


def test_each_hour_maps_to_expected_time_band(spark):
    expected = (
        ["Late Night"] * 6
        + ["Morning Rush"] * 4
        + ["Midday"] * 6
        + ["Evening Rush"] * 4
        + ["Evening"] * 4
    )
    assert evaluate(spark, clock.time_band, "int", [*range(24), None]) == [
        *expected,
        None,
    ]
    assert evaluate(
        spark, clock.band_rank, "string", ["Late Night", "Evening", "Noon"]
    ) == [0, 4, None]


def test_day_parts_wrap_around_midnight(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21, None]
    assert evaluate(spark, clock.day_part_code, "int", hours) == [
        3,
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        None,
    ]
    assert evaluate(spark, clock.day_part_name, "int", [0, 3]) == [
        "morning rush",
        "night",
    ]


def test_last_monday_of_2024_is_in_iso_week_one(spark):
    [parts] = evaluate(
        spark,
        lambda day: array(*clock.date_parts(day).values()),
        "date",
        [date(2024, 12, 30)],
    )
    assert parts == [12, 1, 0]


def test_timestamp_ntz_arithmetic_ignores_session_dst(spark):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30, 30)]
    midnight = clock.start_of_day(date(2024, 3, 10))

    def evaluate_in_dst_gap(column_fn):
        return evaluate(spark, column_fn, "timestamp_ntz", dst_gap_timestamps)[0]

    assert evaluate_in_dst_gap(lambda ts: clock.minutes_between(midnight, ts)) == 150.5
    assert evaluate_in_dst_gap(
        lambda ts: clock.timestamp_at_hour(ts.cast("date"), hour(ts))
    ) == datetime(2024, 3, 10, 2)
    assert (
        evaluate_in_dst_gap(
            lambda ts: clock.epoch_hour(ts) - clock.epoch_hour(midnight)
        )
        == 2
    )


def test_nan_fails_positive_and_range_checks(spark):
    values = [1.0, 0.0, 100.0, NAN]
    assert evaluate(spark, numbers.positive, "double", values) == [
        True,
        False,
        True,
        False,
    ]
    assert evaluate(
        spark, lambda x: numbers.is_positive_below(x, 100), "double", values
    ) == [True, False, False, False]
    assert evaluate(spark, numbers.known, "double", values) == [1.0, 0.0, 100.0, None]


def test_min_max_scale_maps_constant_to_zero_and_preserves_null(spark):
    scaled = evaluate(
        spark,
        lambda x: numbers.min_max_scale(x, lit(3.0), lit(3.0)),
        "double",
        [3.0, None],
    )
    assert scaled == [0, None]


def test_unknown_codes_have_no_label(spark):
    codes = [0, 6, 7, -1, 2**40, None]
    assert evaluate(spark, labels.payment_label, "bigint", codes) == [
        "Flex Fare",
        "Voided Trip",
        *[None] * 4,
    ]
    assert evaluate(spark, labels.yes_no, "string", ["Y", "N", "y", " N", ""]) == [
        True,
        False,
        None,
        None,
        None,
    ]


def test_route_and_holiday_labels(spark):
    routes = evaluate(
        spark,
        lambda dropoff_zone: labels.route_label(lit("A"), dropoff_zone),
        "string",
        ["B", None],
    )
    assert routes == ["A to B", "A to nan"]
    assert evaluate(
        spark, labels.is_airport, "string", ["Gull Airport", "Airport Road", None]
    ) == [True, False, False]
    assert evaluate(spark, labels.holiday_flag, "string", ["Quay Day", "None"]) == [
        1,
        0,
    ]


def test_parsers_enforce_strict_formats(spark):
    def parse(parser, *texts):
        return evaluate(spark, parser, "string", list(texts))

    assert parse(
        parsing.plain_decimal, "-1.5", "7", "1e3", " 1", "1d", "NaN", "1\n"
    ) == [-1.5, 7.0, *[None] * 5]
    assert parse(
        parsing.whole_number, "2.0", "-3", str(2**53 + 1), "2.5", "9" * 20
    ) == [2, -3, 2**53 + 1, None, None]
    assert parse(parsing.day_first_date, "01/02/2024", "31/02/2024", "1/2/2024") == [
        date(2024, 2, 1),
        None,
        None,
    ]
    assert parse(parsing.iso_date, "2024-02-29", "2023-02-29", "2024") == [
        date(2024, 2, 29),
        None,
        None,
    ]
    assert parse(parsing.weather_measure, "T", "M", "0.25", "t") == [
        0.0,
        None,
        0.25,
        None,
    ]

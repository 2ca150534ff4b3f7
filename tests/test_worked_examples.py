"""Test reports against hand-calculated values on small synthetic trip datasets with ties, nulls and gaps."""

from datetime import date, datetime, time, timedelta
from math import log, sqrt

import pytest

from fareloom.catalog import discover_jobs
from tests.messy_data import NAN, enumerate_file_lines, make_trip, write_messy_tables

# Three Mondays and a Tuesday. The last day has no weather report.
JAN1 = date(2024, 1, 1)
JAN2 = date(2024, 1, 2)
JAN8 = date(2024, 1, 8)
NOV4 = date(2024, 11, 4)
ALDER = "Alder Square"
BIRCH = "birch Row"
GULL = "Gull Airport"
OUTSIDE = "Outside Manhattan"
MORNING = "Morning Rush"
MIDDAY = "Midday"
EVENING = "Evening Rush"


def at_hour(day: date, hour: int) -> datetime:
    return datetime.combine(day, time(hour))


def make_route_trip(
    pickup: datetime,
    origin: int,
    destination: int | None,
    fare: float,
    miles: float = 1,
    **overrides,
) -> dict:
    amounts = {"fare_amount": fare, "total_amount": fare + 5, "trip_distance": miles}
    return make_trip(
        pickup, pulocationid=origin, dolocationid=destination, **amounts, **overrides
    )


@pytest.fixture(scope="module")
def ten_trips(tmp_path_factory) -> str:
    """Write ten trips, including one duplicate and one refund. Zones 1 and 3 share a name; zone 4's name is null."""
    march_csv_lines = [
        "TPEP_PICKUP_DATETIME,x",
        "2024-03-01 10:00:00,",
        "2024-04-01 10:00:00,",
        ",",
        "soon,",
    ]
    return write_messy_tables(
        tmp_path_factory.mktemp("ten_trips"),
        trips=[
            *[make_route_trip(at_hour(JAN1, 8), 1, 2, 10, 2)] * 2,
            make_route_trip(
                at_hour(JAN1, 9),
                3,
                2,
                40,
                5,
                vendorid=2,
                passenger_count=None,
                payment_type=2,
                tip_amount=0,
            ),
            make_route_trip(at_hour(JAN1, 17), 1, 2, 30, 3),
            make_route_trip(at_hour(JAN2, 8), 1, 2, 12, 4, passenger_count=NAN),
            make_route_trip(at_hour(JAN8, 8), 1, 2, 20, 4),
            make_route_trip(at_hour(JAN8, 12), 2, 8, 50, 10, ratecodeid=None),
            make_route_trip(at_hour(NOV4, 12), 2, 9, 30, 5),
            make_route_trip(at_hour(NOV4, 12), 4, None, 8),
            make_route_trip(at_hour(JAN1, 7), 1, 2, -10),
        ],
        weather_reports=[
            ("2024-01-01", "CITY", "40", "T", "0", "10", "20", "2", "13"),
            ("2024-01-02", "CITY", "50", "1", "M", "M", "M", "2", None),
            ("2024-01-08", "CITY", "60", "0.5", "0", "30", "1", "8", "2"),
        ],
        holidays=[
            ("01/01/2024", "First Day", "National"),
            ("02/01/2024", "Fair Day", "Not a holiday"),
            ("25/12/2024", "Far Day", "National"),
            ("31/02/2024", "No Such Day", "National"),
        ],
        trip_lines=[
            *enumerate_file_lines({"a_2024-03.csv": march_csv_lines}),
            ("headless.csv", 2, "1"),
        ],
    )


@pytest.fixture(scope="module")
def four_hours(tmp_path_factory) -> str:
    """Write a week of hourly warm-up trips for three zones, then two more hours of trips each for zones 1 and 3."""
    warm_up_trips = [
        make_route_trip(at_hour(JAN1, 0) + timedelta(hours=hour), zone, 2, 99)
        for zone in (1, 2, 3)
        for hour in range(168)
    ]
    monday = datetime(2024, 10, 28, 8)
    friday = datetime(2024, 11, 1)
    saturday = datetime(2024, 11, 2, 8)
    report_trips = [
        make_route_trip(monday, 1, 2, 10),
        make_route_trip(friday, 3, 2, 40),
    ] * 3 + [make_route_trip(saturday, 1, 2, 30), make_route_trip(monday, 3, 2, 20)]
    return write_messy_tables(
        tmp_path_factory.mktemp("four_hours"), trips=warm_up_trips + report_trips
    )


# Each case is (job name, select expressions with an optional WHERE clause, expected rows).
TEN_TRIP_CASES = [
    (
        "route_period_cells",
        "pickup_date, time_of_day, dropoff_zone, total_ride_count, avg_fare_amount, max_wind_speed, holiday",
        [
            (JAN1, MORNING, BIRCH, 3, 20, 10, "First Day"),
            (JAN1, EVENING, BIRCH, 1, 30, 10, "First Day"),
            (JAN2, MORNING, BIRCH, 1, 12, 20, "None"),
            (JAN8, MORNING, BIRCH, 1, 20, 30, "None"),
            (JAN8, MIDDAY, GULL, 1, 50, 30, "None"),
            (NOV4, MIDDAY, OUTSIDE, 1, 30, None, "None"),
        ],
    ),
    (
        "wide_route_cells",
        "pickup_date, dropoff_zone, lag_demand, snow, low_vis, holiday WHERE pickup_date > '2024-01-01'",
        [
            (JAN2, BIRCH, 3, None, False, "Fair Day"),
            (JAN8, BIRCH, 1, 0, True, "None"),
            (JAN8, GULL, 0, 0, True, "None"),
            (NOV4, "Gull Airport Road", 0, None, None, "None"),
        ],
    ),
    (
        "aggregate_labelled_trips",
        "pickup_date, time_of_day, service_route, total_ride_count, avg_fare_amount, lag_demand, temp_high",
        [
            (JAN1, MORNING, "Core to Core", 2, 10, 0, 40),
            (JAN1, MORNING, "nan to Core", 1, 40, 0, 40),
            (JAN1, EVENING, "Core to Core", 1, 30, 0, 40),
            (JAN2, MORNING, "Core to Core", 1, 12, 3, 50),
            (JAN8, MORNING, "Core to Core", 1, 20, 1, 60),
            (NOV4, MIDDAY, "Core to Outer", 1, 30, 0, None),
            (NOV4, MIDDAY, "Core to nan", 1, 8, 0, None),
        ],
    ),
    (
        "route_calendar_lags",
        "pickup_date, lag_demand, lag_fare, lag_distance WHERE lag_demand > 0",
        [(JAN2, 3, 20, 3)],
    ),
    (
        "hourly_route_lags",
        "pickup_date, pickup_hr, lag_demand, lag_fare WHERE lag_demand > 0",
        [(JAN2, 8, 3, 25)],
    ),
    (
        "intraday_band_lag",
        "pickup_date, band_rank, lag_band_demand WHERE lag_band_demand >= 0",
        [(JAN1, 3, 3)],
    ),
    (
        "route_totals",
        "*",
        [
            ("Alder Square to birch Row", 6, 122, 152, 4, 20, True),
            ("birch Row to Gull Airport", 1, 50, 55, 1, 10, True),
            ("birch Row to Gull Airport Road", 1, 30, 35, 1, 5, True),
            ("nan to nan", 1, 8, 13, 1, 1, True),
        ],
    ),
    (
        "route_profitability",
        "dropoff_zone, demand, avg_fare, avg_distance, profitability, fare_per_mile",
        [
            (BIRCH, 6, 20.5, 5, 4.1, 6.1),
            (GULL, 1, 50, 10, 5, 5),
            (OUTSIDE, 1, 30, 5, 6, 6),
        ],
    ),
    ("route_rankings", "place, dropoff_zone", [(1, BIRCH), (2, GULL), (3, OUTSIDE)]),
    (
        "zone_profitability",
        "*",
        [(ALDER, 6, 20.5, 5, 4.1, 6.1), (BIRCH, 2, 40, 7.5, 16 / 3, 16 / 3)],
    ),
    (
        "zone_map_table",
        "shape_id, demand, profitability",
        [(1, 6, 4.1), (2, 6, 4.1), (3, None, None), (4, None, None), (5, None, None)],
    ),
    (
        "top_zones_by_cell_demand",
        "*",
        [(1, ALDER, 1.5, 20.5, 30.25, False), (2, BIRCH, 1, 40, 30.25, True)],
    ),
    (
        "zone_hour_clock_lags",
        "* WHERE demand_hour_ago + demand_day_ago + demand_week_ago > 0",
        [(at_hour(JAN2, 8), 1, 1, 0, 2, 0), (at_hour(JAN8, 8), 1, 1, 0, 0, 2)],
    ),
    (
        "dense_zone_hour_grid",
        "count(*), sum(total_ride_count), count_if(avg_fare_amount = 0), sum(total_trip_distance)",
        [(366 * 4 * 2, 8, 366 * 4 * 2 - 7, 35)],
    ),
    (
        "daily_demand_logs",
        "*",
        [
            (JAN1, 4, 2, 40, 0, 20, log(4), None, log(20)),
            (JAN2, 1, 1, 50, 1, None, 0, 0, None),
            (JAN8, 2, 1, 60, 0.5, 1, log(2), log(0.5), 0),
            (NOV4, 1, 1, None, None, None, 0, None, None),
        ],
    ),
    (
        "daily_fare_distance",
        "* WHERE pickup_date < '2024-01-08'",
        [
            (JAN1, 25, 4, 12, 3, "Monday", "First Day"),
            (JAN2, 12, 1, 4, 4, "Tuesday", "None"),
        ],
    ),
    (
        "daily_fare_weather",
        "pickup_date, daily_avg_fare_amount, temp_squared_x_fare",
        [(JAN1, 25, 40_000), (JAN2, 12, 30_000), (JAN8, 35, 126_000), (NOV4, 30, None)],
    ),
    (
        "demand_by_weather",
        "*",
        [
            ("freezing_rain", 0, 3, 7 / 3),
            *[("thunder", 0, 2, 1.5), ("thunder", 1, 1, 4)],
            *[("low_vis", 0, 2, 2.5), ("low_vis", 1, 1, 2)],
            *[("cloud_coverage", 2, 2, 2.5), ("cloud_coverage", 8, 1, 2)],
            *[("reported_wind", 10, 1, 4), ("reported_wind", 30, 1, 2)],
        ],
    ),
    (
        "weather_correlations",
        "variable_b, pair_count, correlation WHERE variable_a = 'max_temp'",
        [
            ("max_temp", 3, 1),
            ("max_wind_speed", 3, 1),
            ("cloud_coverage", 3, sqrt(3) / 2),
            ("total_ride_count", 3, -sqrt(3 / 7)),
        ],
    ),
    (
        "daily_weather_histograms",
        "bin, bin_low, day_count WHERE measure = 'max_temp' AND day_count > 0",
        [(0, 40, 1), (5, 50, 1), (9, 58, 1)],
    ),
    (
        "holiday_demand",
        "holiday, day_name, rides, usual_rides",
        [
            ("First Day", "Monday", 4, 1.5),
            ("Fair Day", "Tuesday", 1, None),
            ("Far Day", "Wednesday", 0, None),
        ],
    ),
    (
        "hourly_demand_fare_profile",
        "*",
        [
            (8, 4 / 3, 14, 29.625, False),
            (9, 1, 40, 29.625, True),
            (12, 1.5, 34.5, 29.625, True),
            (17, 1, 30, 29.625, True),
        ],
    ),
    (
        "band_profile",
        "*",
        [(MORNING, 1, 1.25, 20.5), (MIDDAY, 2, 1.5, 34.5), (EVENING, 3, 1, 30)],
    ),
    (
        "demand_heatmap",
        "day_name, h07, h08, h12",
        [("Mon", None, 1.5, 1.5), ("Tue", None, 1, None)],
    ),
    (
        "fare_by_weekday",
        "*",
        [(0, "Monday", 30, 1.4, 21, True), (1, "Tuesday", 12, 1, 21, False)],
    ),
    (
        "fare_by_month",
        "*",
        [(1, "Jan", 26.4, 1.4, 28.2, False), (11, "Nov", 30, 1, 28.2, True)],
    ),
    (
        "lag_baseline_metrics",
        "target, split, cell_count, mean_residual, mae, mse, r2",
        [
            ("demand", "train", 5, 0.8, 1.6, 3.2, -4),
            ("demand", "test", 1, 1, 1, 1, None),
            ("fare", "train", 5, 22.4, 25.6, 852.8, 1 - 852.8 / 171.84),
            ("fare", "test", 1, 30, 30, 900, None),
        ],
    ),
    (
        "charge_breakdown",
        "pickup_month, vendorid, ratecodeid, rides, total, mean WHERE measure = 'passenger_count'",
        [
            (1, 1, 1, 5, 4, 1),
            (1, 1, None, 1, 1, 1),
            (1, 2, 1, 1, 0, None),
            (11, 1, 1, 2, 2, 1),
        ],
    ),
    (
        "describe_trips",
        "* WHERE column_name IN ('fare_amount', 'passenger_count')",
        [
            ("fare_amount", 9, 70 / 3, sqrt(226), 8, 10, 20, 30, 50),
            ("passenger_count", 9, 1, 0, 1, 1, 1, 1, 1),
        ],
    ),
    (
        "trip_correlations",
        "variable_b, pair_count, correlation WHERE variable_a = 'fare_amount' AND variable_b RLIKE 'total|passenger'",
        [("total_amount", 10, 1), ("passenger_count", 8, None)],
    ),
    (
        "amount_histograms",
        "bin, trip_count WHERE measure = 'fare_amount' AND trip_count > 0",
        [(0, 1), (2, 2), (4, 1), (14, 1), (26, 2), (38, 1), (49, 1)],
    ),
    (
        "log_histograms_by_payment",
        "bin, bin_low, trip_count WHERE payment_label = 'Cash' AND measure = 'tip_amount' AND trip_count > 0",
        [(50, 0, 1)],
    ),
    (
        "approx_busy_routes",
        "*",
        [(1, 2, 5, 8), (3, 2, 1, 8), (2, 8, 1, 8), (2, 9, 1, 8)],
    ),
    ("payment_mix", "*", [("Credit Card", 8, 1), ("Cash", 1, 2)]),
    (
        "amount_audit",
        "*",
        [("fare_amount", 8, 0, 0), ("tip_amount", 0, 0, 0), ("total_amount", 13, 0, 0)],
    ),
    (
        "trip_column_profile",
        "* WHERE null_place <= 3",
        [
            *[
                ("raw", "passenger_count", 10, 2, 1, 1),
                ("valid", "passenger_count", 9, 2, 1, 1),
            ],
            *[
                ("raw", "dolocationid", 10, 1, 3, 2),
                ("valid", "dolocationid", 9, 1, 3, 2),
            ],
            *[("raw", "ratecodeid", 10, 1, 1, 3), ("valid", "ratecodeid", 9, 1, 1, 3)],
        ],
    ),
    (
        "monthly_file_summary",
        "*",
        [
            (1, 8, at_hour(JAN1, 7), at_hour(JAN8, 12), 3, 20.25),
            (11, 2, at_hour(NOV4, 12), at_hour(NOV4, 12), 2, 19),
        ],
    ),
    (
        "trip_file_audit",
        "*",
        [
            (
                "a_2024-03.csv",
                4,
                1,
                17,
                datetime(2024, 3, 1, 10),
                datetime(2024, 4, 1, 10),
                1,
            ),
            ("headless.csv", 1, 1, 18, None, None, 0),
        ],
    ),
]

FOUR_HOUR_CASES = [
    (
        "temporal_split_summary",
        "split, cell_count, zone_count, first_hour, avg_demand",
        [
            ("train", 2, 2, datetime(2024, 10, 28, 8), 2),
            ("test", 2, 2, datetime(2024, 11, 1), 2),
        ],
    ),
    ("top_zones_by_hourly_demand", "*", [(1, 1, ALDER, 2, 20), (2, 3, ALDER, 2, 30)]),
    ("fare_profit_by_hour", "*", [(0, 3, 40, 2, 42), (8, 5 / 3, 20, 2, 22)]),
    (
        "demand_by_band_daytype",
        "*",
        [
            ("Late Night", "Weekday", 0, 1, 3),
            (MORNING, "Weekday", 1, 2, 2),
            (MORNING, "Weekend", 1, 1, 1),
        ],
    ),
    (
        "zone_hour_heatmap",
        "day_name, h00, h08",
        [("Mon", None, 2), ("Fri", 3, None), ("Sat", None, 1)],
    ),
    (
        "zone_hour_band_profile",
        "*",
        [("Late Night", 0, 3, 40), (MORNING, 1, 5 / 3, 20)],
    ),
    ("zone_hour_fare_by_hour", "*", [(0, 3, 40, 30, True), (8, 5 / 3, 20, 30, False)]),
    (
        "zone_hour_fare_by_month",
        "*",
        [(10, "Oct", 15, 2, 25, False), (11, "Nov", 35, 2, 25, True)],
    ),
    (
        "band_zone_export",
        "* WHERE pulocationid = 1",
        [(MORNING, 1, 2, 20, 80, 8, 0, 10, 0)],
    ),
    (
        "zones_without_history",
        "* WHERE locationid <= 4",
        [(2, BIRCH, 168, 168), (4, None, 0, 0)],
    ),
]


def normalize_rows(rows: list) -> list[tuple]:
    rounded = (
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )
    return sorted(rounded, key=lambda row: [(value is None, value) for value in row])


@pytest.mark.parametrize(
    ("folder", "name", "view", "expected"),
    [
        pytest.param(fixture_name, *case, id=case[0])
        for fixture_name, cases in (
            ("ten_trips", TEN_TRIP_CASES),
            ("four_hours", FOUR_HOUR_CASES),
        )
        for case in cases
    ],
)
def test_job_returns_expected_rows(spark, request, folder, name, view, expected):
    columns, _, condition = view.partition(" WHERE ")
    result_df = discover_jobs()[name](spark, request.getfixturevalue(folder))
    assert normalize_rows(
        result_df.filter(condition or "true").selectExpr(*columns.split(", ")).collect()
    ) == normalize_rows(expected)


def test_aggregate_labelled_trips_without_date_key(spark, ten_trips):
    group_keys = ["pickup_month", "dropoff_service_zone", "stored_and_forwarded"]
    actual = discover_jobs()["aggregate_labelled_trips"](
        spark, ten_trips, keys=group_keys
    ).collect()
    expected = [
        (1, "Core", False, 6, 122 / 6),
        (1, "Air", False, 1, 50),
        (11, "Outer", False, 1, 30),
    ]
    assert normalize_rows(actual) == normalize_rows(expected)

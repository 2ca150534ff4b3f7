from collections import Counter
from datetime import datetime

import pytest

from fareloom import Study
from fareloom.operators import cleaning
from fareloom.operators.context import WEATHER_CODES, clean_weather
from fareloom.plans import routes, trends
from fareloom.plans.trips import clean_trips, cleaning_funnel
from fareloom.session import create_local_df
from fareloom.sources.schemas import WEATHER_REPORTS_SCHEMA
from tests.messy_data import NAN, make_trip, write_messy_tables
from tests.support import create_trips_df

NOON = datetime(2024, 6, 3, 12)


def test_rejected_trips_are_quarantined_with_first_failed_rule(spark, tmp_path):
    trips = [
        make_trip(NOON),
        make_trip(NOON, fare_amount=NAN, trip_distance=0.0),
        make_trip(NOON, fare_amount=None),
        make_trip(NOON, trip_distance=-1.0, pulocationid=404),
        make_trip(NOON, minutes=0),
        make_trip(NOON, tpep_dropoff_datetime=None),
        make_trip(datetime(2023, 6, 3), pulocationid=12),
        make_trip(datetime(2025, 1, 1), file_month=6),
    ]
    data_dir = write_messy_tables(tmp_path / "data", trips=trips)
    funnel = cleaning_funnel(spark, data_dir, out_dir=str(tmp_path / "out")).collect()
    quarantined_rows = spark.read.parquet(str(tmp_path / "out/removed_trips")).collect()

    expected = {"fare": 2, "distance": 1, "time": 2, "borough": 1, "year": 1}
    assert {row.outcome: row.trip_count for row in funnel} == expected | {"kept": 1}
    assert Counter(row.outcome for row in quarantined_rows) == expected


def test_dropoff_zone_name_is_preserved_only_for_study_borough_and_airports(
    spark, tmp_path
):
    expected_names = {2: "birch Row", 4: None, 8: "Gull Airport", 11: "Lost Airport"}
    zone_ids = [2, 4, 8, 9, 10, 11, 12, 404, None]
    trips = [
        make_trip(NOON, dolocationid=zone_id, fare_amount=float(fare))
        for fare, zone_id in enumerate(zone_ids, 1)
    ]
    actual = (
        clean_trips(spark, write_messy_tables(tmp_path, trips=trips))
        .orderBy("fare_amount")
        .collect()
    )
    assert [row.dropoff_zone for row in actual] == [
        expected_names.get(zone_id, "Outside Manhattan") for zone_id in zone_ids
    ]


def test_year_borough_and_file_months_are_configurable(spark, tmp_path):
    march = datetime(2023, 3, 1)
    matching_trip = make_trip(march, pulocationid=9)
    trips = [
        matching_trip,
        matching_trip | {"file_month": 4},
        make_trip(march),
        make_trip(NOON, pulocationid=9, file_month=3),
    ]
    study = Study(year=2023, borough="Eastmark", months=(1, 3))
    [cleaned_trip] = clean_trips(
        spark, write_messy_tables(tmp_path, trips=trips), study
    ).collect()
    assert (cleaned_trip.pickup_zone, cleaned_trip.dropoff_zone) == (
        "Gull Airport Road",
        "Outside Eastmark",
    )


@pytest.mark.parametrize("months", [(0, 3), (4, 3), (1, 13)])
def test_study_rejects_invalid_month_ranges(months):
    with pytest.raises(ValueError, match="months"):
        Study(months=months)


def test_total_amount_limit_can_be_disabled(spark):
    trips_df = create_trips_df(
        spark,
        [make_trip(NOON, total_amount=total) for total in (499.0, 500.0, 0.0, NAN)],
    )
    assert cleaning.model_trips(trips_df).count() == 1
    assert cleaning.model_trips(trips_df, cleaning.TripLimits(total=None)).count() == 2


def test_clean_weather_includes_optional_flags_when_requested(spark):
    report = ("2024-01-01", "CITY", *["1"] * 6, "479X")
    row = clean_weather(
        create_local_df(spark, [report], WEATHER_REPORTS_SCHEMA), list(WEATHER_CODES)
    ).first()
    assert {flag for flag in WEATHER_CODES if row[flag]} == {
        "ice",
        "duststorm",
        "blowing_snow",
        "tornado",
    }


def test_averages_weight_cells_equally_unless_weighted_by_ride_count(spark, tmp_path):
    trips = [
        make_trip(NOON, fare_amount=10.0),
        *[make_trip(datetime(2024, 6, 4, 12), fare_amount=20.0)] * 3,
    ]
    data_dir = write_messy_tables(tmp_path, trips=trips)
    route = routes.route_profitability(spark, data_dir).first()
    assert (route.demand, route.avg_fare, route.avg_distance, route.profitability) == (
        4,
        15,
        4,
        3.75,
    )
    assert route.fare_per_mile == 8.75
    assert trends.fare_by_month(spark, data_dir).first().avg_fare_amount == 15
    assert (
        trends.fare_by_month(spark, data_dir, weighted=True).first().avg_fare_amount
        == 17.5
    )

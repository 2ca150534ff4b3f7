import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd

from fareloom.operators import cells
from fareloom.operators.series import interpolate
from fareloom.plans import zone_series
from fareloom.session import create_local_df
from fareloom.sources.output import OutputFolder
from tests.messy_data import make_trip, write_messy_tables
from tests.support import assert_same_rows, read_export, to_pandas


def route_cells(spark, periods):
    schema = (
        "pickup_date date, time_of_day string, total_ride_count bigint, "
        "pickup_zone string, dropoff_zone string, avg_fare_amount double, avg_trip_distance double"
    )
    return create_local_df(
        spark, [(*period, "A", "B", 9.0, 1.5) for period in periods], schema
    )


def test_calendar_and_row_lags_differ_across_date_gap(spark):
    rides_by_date = {date(2024, 2, 29): 5, date(2024, 3, 1): 7, date(2024, 3, 3): 3}
    df = route_cells(
        spark, [(day, "Midday", rides) for day, rides in rides_by_date.items()]
    )
    assert [
        row.lag_demand
        for row in cells.with_previous_day_lags(df).orderBy("pickup_date").collect()
    ] == [0, 5, 0]
    assert [
        row.lag_demand
        for row in cells.with_last_observed_day_lag(df).orderBy("pickup_date").collect()
    ] == [0, 5, 7]


def test_band_lags_skip_empty_bands_and_reset_at_midnight(spark):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    df = route_cells(
        spark,
        [
            (first_day, "Late Night", 2),
            (first_day, "Evening", 4),
            (second_day, "Late Night", 6),
        ],
    )
    lagged_rows = cells.with_previous_band_lag(df).orderBy("total_ride_count").collect()
    assert [row.lag_band_demand for row in lagged_rows] == [None, 2, None]


def test_hourly_export_requires_over_one_week_of_observed_hours_per_zone(
    spark, tmp_path
):
    hours_by_zone = {1: 168, 2: 170}
    start = datetime(2024, 1, 1)
    trips = [
        make_trip(start + timedelta(hours=2 * i), pulocationid=zone)
        for zone in hours_by_zone
        for i in range(hours_by_zone[zone])
    ]
    data_dir = write_messy_tables(tmp_path, trips=trips)
    assert [
        row.pulocationid
        for row in zone_series.hourly_demand_export(spark, data_dir).collect()
    ] == [2, 2]
    excluded_zones = {
        row.locationid: row.observed_hours
        for row in zone_series.zones_without_history(spark, data_dir).collect()
    }
    assert excluded_zones == {1: 168, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}


def test_interpolation_matches_pandas(spark):
    rng = random.Random(5)
    rows = [
        (series_id, step**2, rng.uniform(0, 9) if rng.random() < 0.4 else None)
        for series_id in range(60)
        for step in range(rng.randrange(1, 12))
    ]
    df = create_local_df(spark, rows, "series int, step int, raw double").repartition(3)
    actual = to_pandas(
        interpolate(df, ["series"], "step", "raw", "filled")
    ).sort_values(["series", "step"])
    np.testing.assert_allclose(
        actual["filled"],
        actual.groupby("series")["raw"].transform(pd.Series.interpolate),
    )


def test_hourly_export_is_sorted_and_round_trips(spark, small_dir, messy_dir, tmp_path):
    zone_series.hourly_demand_export(spark, small_dir, out_dir=str(tmp_path))
    result_df = zone_series.hourly_demand_export(
        spark, messy_dir, out_dir=str(tmp_path)
    )

    assert_same_rows(
        OutputFolder(spark, str(tmp_path)).read_csv("hourly_demand", result_df.schema),
        result_df,
    )
    exported_pdf = read_export(tmp_path / "hourly_demand")
    assert list(exported_pdf.columns) == result_df.columns
    assert exported_pdf.set_index(
        ["pulocationid", "pickup_hour"]
    ).index.is_monotonic_increasing


def test_band_export_writes_result_and_row_counts_per_band(spark, small_dir, tmp_path):
    result_df = zone_series.band_zone_export(spark, small_dir, out_dir=str(tmp_path))
    assert_same_rows(
        OutputFolder(spark, str(tmp_path)).read_csv("band_zones", result_df.schema),
        result_df,
    )
    counts = read_export(tmp_path / "rows_per_band").set_index("time_of_day")[
        "row_count"
    ]
    assert (
        counts.to_dict() == to_pandas(result_df)["time_of_day"].value_counts().to_dict()
    )

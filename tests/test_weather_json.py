from collections import Counter

from fareloom.plans.loading import ingest_weather_json, station_wind_interpolation
from tests.messy_data import generate_messy_payloads, write_table
from tests.support import assert_same_rows, run_reference_sql


def test_malformed_payloads_are_quarantined_with_a_reason(spark, messy_dir, tmp_path):
    stations = {
        row.station
        for row in ingest_weather_json(spark, messy_dir, str(tmp_path)).collect()
    }
    quarantined = spark.read.parquet(str(tmp_path / "unreadable_payloads")).collect()

    assert stations == {"A", "a", "B", "C"}
    assert Counter(row.reason for row in quarantined) == {
        "malformed JSON": 3,
        "no results array": 3,
        "empty": 2,
    }
    assert {
        (row.payload_id, row.fetched_at, row.payload) for row in quarantined
    } <= set(generate_messy_payloads())


def test_incremental_ingestion_is_order_independent_and_idempotent(
    spark, messy_dir, tmp_path
):
    payloads = generate_messy_payloads()
    for batch_id, batch in enumerate(
        [payloads[3:], payloads[:1], payloads[1:3], payloads[1:3]]
    ):
        write_table(tmp_path / str(batch_id), "weather_payloads", batch)
        result_df = ingest_weather_json(
            spark, str(tmp_path / str(batch_id)), str(tmp_path / "out")
        )
    assert_same_rows(result_df, run_reference_sql("ingest_weather_json", messy_dir))

    ingest_weather_json(spark, messy_dir, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/unreadable_payloads")).count() == 8


def test_wind_is_interpolated_by_row_not_by_day(spark, messy_dir):
    rows = (
        station_wind_interpolation(spark, messy_dir)
        .filter("station = 'A'")
        .orderBy("weather_date")
        .collect()
    )
    assert [row.max_wind_speed for row in rows] == [None, 1, 3, 5, 7, 7]
    assert [row.was_filled for row in rows] == [False, False, True, True, False, True]

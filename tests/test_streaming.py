import random
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from fareloom.plans.data import TripData
from fareloom.sources.output import OutputFolder
from fareloom.sources.storage import new_scratch_path
from fareloom.streaming import backfill
from fareloom.streaming.live import (
    CleanTripLog,
    FareScoring,
    RouteFeatures,
    TopRoutes,
    ZoneHourDemand,
)
from fareloom.streaming.replay import ChangedInputError
from fareloom.streaming.watch import watch_csv_files, watch_trips
from tests.messy_data import (
    generate_messy_files,
    enumerate_file_lines,
    make_trip,
    write_csv_files,
    write_messy_tables,
    write_table,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    run_reference_sql,
    stopping_at,
    create_trips_df,
)

JOBS = {
    "stream_zone_hour_demand": ZoneHourDemand,
    "stream_route_features": RouteFeatures,
    "stream_top_routes": TopRoutes,
    "stream_fare_scoring": FareScoring,
}


@pytest.fixture
def deliver(spark, messy_dir, tmp_path):
    """Return a helper that appends trips to the source directory and processes them with a new job instance."""

    def append_and_process(job_type, trips):
        source_dir = str(tmp_path / "arrivals")
        create_trips_df(spark, trips).write.mode("append").parquet(source_dir)
        job = job_type(
            TripData(spark, messy_dir), OutputFolder(spark, str(tmp_path / "out"))
        )
        job.catch_up(watch_trips(spark, source_dir))
        return job

    return append_and_process


def delete_batch_commit(out_dir: Path, batch: int) -> None:
    """Simulate a failure after a batch writes its output but before Spark commits it to the checkpoint."""
    for name in (str(batch), f".{batch}.crc"):
        (out_dir / "checkpoint/commits" / name).unlink()


def test_late_arriving_trips_update_lags_across_month_boundary(deliver):
    def collect_lags(job):
        return {
            row.pickup_date: (row.lag_demand, row.lag_fare)
            for row in job.current().collect()
        }

    deliver(RouteFeatures, [make_trip(datetime(2024, 3, 1, 12))])
    late_data_job = deliver(
        RouteFeatures,
        [
            make_trip(datetime(2024, 2, 29, 12), fare_amount=fare)
            for fare in (10.0, 20.0)
        ],
    )
    assert collect_lags(late_data_job) == {
        date(2024, 2, 29): (0, 0),
        date(2024, 3, 1): (2, 15),
    }
    next_job = deliver(RouteFeatures, [make_trip(datetime(2024, 3, 9, 12))])
    assert collect_lags(next_job) == collect_lags(late_data_job) | {
        date(2024, 3, 9): (0, 0)
    }


def test_top_routes_are_published_after_each_batch(deliver):
    noon = datetime(2024, 6, 3, 12)
    initial_routes = (
        deliver(TopRoutes, [make_trip(noon, dolocationid=2)]).current().collect()
    )
    updated_routes = (
        deliver(TopRoutes, [make_trip(noon, dolocationid=8)] * 2)
        .current()
        .orderBy("place")
        .collect()
    )
    assert [(row.dropoff_zone, row.demand) for row in initial_routes] == [
        ("birch Row", 1)
    ]
    assert [(row.dropoff_zone, row.demand) for row in updated_routes] == [
        ("Gull Airport", 2),
        ("birch Row", 1),
    ]


def test_fare_scoring_reuses_saved_model_after_restart(deliver, tmp_path):
    deliver(FareScoring, [make_trip(datetime(2024, 11, 5))])
    model_mtimes = get_file_mtimes(tmp_path / "out/model")
    job = deliver(
        FareScoring,
        [make_trip(datetime(2024, 11, 5)), make_trip(datetime(2024, 10, 5))],
    )
    assert get_file_mtimes(tmp_path / "out/model") == model_mtimes
    assert [row.trip_count for row in job.current().collect()] == [2]


def test_stream_ingests_each_csv_file_exactly_once(spark, messy_dir, tmp_path):
    files = list(generate_messy_files().items())
    source_dir = write_csv_files(tmp_path / "arrivals", dict(files[2:]))
    job = CleanTripLog(
        TripData(spark, messy_dir),
        OutputFolder(spark, str(tmp_path / "out")),
        source_dir,
    )
    query = job.start(watch_csv_files(spark, source_dir), interval="0 seconds")
    query.processAllAvailable()
    query.stop()

    delete_batch_commit(tmp_path / "out", batch=0)
    write_csv_files(tmp_path / "arrivals", dict(files[:2]))
    job.catch_up(watch_csv_files(spark, source_dir, files_per_batch=1))

    assert_same_rows(job.current(), run_reference_sql("stream_trip_files", messy_dir))
    assert spark.read.parquet(str(tmp_path / "out/rejected_lines")).count() == 14


def test_interrupted_file_backfill_resumes(spark, messy_dir, tmp_path):
    with stopping_at(
        OutputFolder,
        "write_table",
        lambda output, name, *_: name == "rejected_lines/batch=2",
    ):
        backfill.stream_trip_files(spark, messy_dir, out_dir=str(tmp_path))
    resumed_df = backfill.stream_trip_files(spark, messy_dir, out_dir=str(tmp_path))
    assert_same_rows(resumed_df, run_reference_sql("stream_trip_files", messy_dir))
    assert spark.read.parquet(str(tmp_path / "rejected_lines")).count() == 15


def test_backfill_ingests_new_files_and_rejects_modified_files(spark, tmp_path):
    files = list(generate_messy_files().items())
    out_dir = str(tmp_path / "out")
    for num_files in (1, 2, 3):
        data_dir = write_messy_tables(
            tmp_path / "data", trip_lines=enumerate_file_lines(dict(files[:num_files]))
        )
        actual_df = backfill.stream_trip_files(spark, data_dir, out_dir=out_dir)
        assert_same_rows(actual_df, run_reference_sql("stream_trip_files", data_dir))
    write_table(
        tmp_path / "data", "trip_lines", enumerate_file_lines(dict(files[:3]))[:-1]
    )
    with pytest.raises(ChangedInputError, match="2024-02"):
        backfill.stream_trip_files(spark, data_dir, out_dir=out_dir)


def test_many_batches_retain_bounded_versions_and_clean_up_scratch_files(
    spark, messy_dir, tmp_path
):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
    initial_paths = set(scratch_dir.glob("*"))
    job = ZoneHourDemand(TripData(spark, messy_dir), OutputFolder(spark, str(tmp_path)))
    for batch_id in range(50):
        job.add_batch(
            create_trips_df(
                spark, [make_trip(datetime(2024, 6 if batch_id else 5, 3, 12))]
            ),
            batch_id,
        )
    assert sorted(row.demand for row in job.current().collect()) == [1, 49]
    assert [len(job.table.folder.children(name)) for name in ("data", "commits")] == [
        11,
        10,
    ]
    assert set(scratch_dir.glob("*")) == initial_paths


def test_running_job_reads_weather_reports_added_after_startup(spark, tmp_path):
    data_dir = write_messy_tables(tmp_path / "data", weather_reports=[])
    job = RouteFeatures(
        TripData(spark, data_dir), OutputFolder(spark, str(tmp_path / "out"))
    )
    write_table(
        tmp_path / "data", "weather_reports", [("2024-06-03", "CITY", "81", *["0"] * 6)]
    )
    job.add_batch(
        create_trips_df(spark, [make_trip(datetime(2024, 6, 3, 12))]), batch_id=0
    )
    assert job.current().first().max_temp == 81


@pytest.mark.parametrize("job_type", JOBS.values())
def test_existing_output_without_checkpoint_raises(deliver, tmp_path, job_type):
    (tmp_path / "out" / job_type.RESULT).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="without its checkpoint"):
        deliver(job_type, [make_trip(datetime(2024, 6, 3, 12))])

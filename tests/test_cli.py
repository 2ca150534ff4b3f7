import csv
import json
from datetime import date, datetime

import pytest

from fareloom.catalog import discover_jobs
from fareloom.cli import main
from fareloom.sources.schemas import METER_RECORD_SCHEMA
from tests.messy_data import (
    ZONES,
    format_csv_line,
    generate_messy_files,
    make_trip,
    write_csv_files,
)
from tests.support import assert_same_rows, run_reference_sql


def fareloom(*args) -> None:
    main([str(arg) for arg in args])


def test_list_shows_every_job_with_description(capsys):
    fareloom("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_raw_files_can_be_imported_and_analysed(spark, tmp_path):
    columns = METER_RECORD_SCHEMA.names
    trip_lines = [
        format_csv_line(make_trip(datetime(2024, 7, day, 12)), columns)
        for day in (4, 4, 5)
    ]
    write_csv_files(
        tmp_path / "csv",
        {"cabs_2024-07.csv": ["\N{BYTE ORDER MARK}" + ",".join(columns), *trip_lines]},
    )
    with open(tmp_path / "zones.csv", "w", newline="", encoding="utf-8") as zones_file:
        csv.writer(zones_file).writerows(
            [("LocationID", "Borough", "Zone", "service_zone"), *ZONES]
        )
    records = [
        {"station": station, "valid": "2024-07-04", "high": high}
        for station, high in (("CITY", 88), ("FAR", 1))
    ]
    (tmp_path / "weather.json").write_text(json.dumps({"results": records}, indent=2))

    data_args = ("--data", tmp_path / "data")
    lookup_args = (
        "--zones",
        tmp_path / "zones.csv",
        "--weather",
        tmp_path / "weather.json",
        "--station",
        "CITY",
    )
    fareloom("import", *data_args, "--csv", tmp_path / "csv", *lookup_args)
    fareloom(
        "run",
        "daily_demand_weather",
        *data_args,
        "--months",
        "7",
        "--out",
        tmp_path / "out"
    )

    daily_df = spark.read.parquet(str(tmp_path / "out/result"))
    actual = sorted(
        daily_df.select(
            "pickup_date", "total_ride_count", "holiday", "max_temp"
        ).collect()
    )
    assert actual == [
        (date(2024, 7, 4), 2, "Independence Day", 88),
        (date(2024, 7, 5), 1, "None", None),
    ]

    fareloom("run", "label_trips", *data_args, "--out", tmp_path / "out")
    labels_df = (
        spark.read.parquet(str(tmp_path / "out/result"))
        .select("vendor_name", "rate_name")
        .distinct()
    )
    assert labels_df.collect() == [
        ("Creative Mobile Technologies, LLC", "Standard Rate")
    ]


def test_saved_model_scores_csv_directory(spark, messy_dir, tmp_path):
    csv_dir = write_csv_files(tmp_path / "csv", generate_messy_files())
    fareloom(
        "run",
        "score_trip_files",
        "--data",
        messy_dir,
        "--out",
        tmp_path / "trained",
        "--seed",
        3,
    )
    fareloom(
        "score",
        "--model",
        tmp_path / "trained",
        "--csv",
        csv_dir,
        "--out",
        tmp_path / "scored",
    )
    assert_same_rows(
        *(
            spark.read.parquet(str(tmp_path / name))
            for name in ("scored/predictions", "trained/result")
        )
    )


def test_watch_once_matches_reference_sql(spark, messy_dir, tmp_path):
    landing_dir = write_csv_files(tmp_path / "csv", generate_messy_files())
    fareloom(
        "watch",
        "trip_files",
        "--data",
        messy_dir,
        "--arrivals",
        landing_dir,
        "--out",
        tmp_path / "out",
        "--once",
    )
    output_df = spark.read.parquet(str(tmp_path / "out/clean_trips")).drop("batch")
    assert_same_rows(output_df, run_reference_sql("stream_trip_files", messy_dir))


def test_run_rejects_unsupported_job_option(messy_dir):
    with pytest.raises(SystemExit, match="payment_mix does not take --seed"):
        fareloom("run", "payment_mix", "--data", messy_dir, "--seed", 1)

import csv
import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from fareloom import Study
from fareloom.plans.loading import (
    aggregate_trip_files,
    ingest_trip_files,
    trip_file_audit,
)
from fareloom.sources import text_lines
from fareloom.sources.storage import Folder, materialize
from fareloom.sources.tables import read_trips
from fareloom.sources.text_lines import read_csv_lines, steady_scans
from fareloom.sources.trip_files import MissingMonthError, split_fields
from tests.messy_data import (
    generate_messy_files,
    generate_messy_lines,
    enumerate_file_lines,
    write_csv_files,
    write_messy_tables,
)
from tests.support import (
    assert_same_rows,
    evaluate,
    get_file_mtimes,
    settings,
    run_reference_sql,
    stopping_at,
)

JANUARY_FILE = "north/trips_2024-01.csv"


def read_quarantine(spark, out_dir: Path):
    return spark.read.parquet(str(out_dir / "trip_files/status=rejected"))


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"é\\', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, split_fields, "string", buffer.getvalue().splitlines())
        == records
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    csv_dir = write_csv_files(
        tmp_path / "in box", generate_messy_files(), newline="\r\n"
    )
    (tmp_path / "in box/notes.txt").write_text("not a trip file")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_csv_lines(spark, csv_dir).collect()
    assert sorted(map(tuple, lines)) == sorted(
        enumerate_file_lines(generate_messy_files())
    )


def test_changed_file_splits_raise_instead_of_misnumbering_lines(spark, tmp_path):
    lines_df = read_csv_lines(spark, write_csv_files(tmp_path, generate_messy_files()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}), pytest.raises(
        Exception, match="no longer"
    ):
        lines_df.collect()


def test_steady_scans_preserves_line_numbers_when_parallelism_drops(spark, tmp_path):
    csv_dir = write_csv_files(tmp_path, generate_messy_files())
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    with settings(spark, {"spark.sql.files.openCostInBytes": "0"}), steady_scans(spark):
        lines_df = read_csv_lines(spark, csv_dir)
        spark.conf.set(parallelism_key, 1)
        try:
            assert sorted(map(tuple, lines_df.collect())) == sorted(
                enumerate_file_lines(generate_messy_files())
            )
        finally:
            spark.conf.unset(parallelism_key)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_csv_ingestion_does_not_materialize_raw_lines(
    spark, messy_dir, tmp_path, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        text_lines,
        "materialize",
        lambda *args: materialized.append(materialize(*args)) or materialized[-1],
    )
    ingest_trip_files(
        spark, messy_dir, csv_dir=write_csv_files(tmp_path, generate_messy_files())
    )
    assert ["line_text" in df.columns for df in materialized] == [False]


def test_csv_ingestion_matches_line_table_ingestion(spark, messy_dir, tmp_path):
    csv_dir = write_csv_files(tmp_path, generate_messy_files())
    assert_same_rows(
        ingest_trip_files(spark, messy_dir, csv_dir=csv_dir),
        run_reference_sql("ingest_trip_files", messy_dir),
    )


def test_every_non_header_line_is_accepted_or_quarantined_with_reason(
    spark, messy_dir, tmp_path
):
    accepted_count = ingest_trip_files(spark, messy_dir, out_dir=str(tmp_path)).count()
    rejected_rows = read_quarantine(spark, tmp_path).collect()

    assert len(generate_messy_files()) + accepted_count + len(rejected_rows) == len(
        generate_messy_lines()
    )
    assert {
        (row.file_name, row.line_no, row.line_text) for row in rejected_rows
    } <= set(generate_messy_lines())
    assert Counter(row.reason for row in rejected_rows) == {
        "no header": 1,
        "wrong field count": 4,
        "bad vendorid": 3,
        "bad fare_amount": 3,
        "bad tip_amount": 1,
        "bad tpep_pickup_datetime": 2,
        "bad tpep_dropoff_datetime": 1,
    }


def test_reloading_month_overwrites_only_its_partitions(spark, messy_dir, tmp_path):
    out_dir = tmp_path / "out"
    non_january_count = (
        ingest_trip_files(spark, messy_dir, out_dir=str(out_dir))
        .filter("NOT file_month <=> 1")
        .count()
    )
    february_mtimes = get_file_mtimes(
        out_dir / "trip_files/status=accepted/file_month=2"
    )

    corrected_dir = write_messy_tables(
        tmp_path / "data",
        trip_lines=enumerate_file_lines(
            {JANUARY_FILE: generate_messy_files()[JANUARY_FILE][:11]}
        ),
    )
    trips_df = ingest_trip_files(
        spark, corrected_dir, Study(months=(1, 1)), str(out_dir)
    )

    assert trips_df.filter("file_month = 1").count() == 10
    assert trips_df.count() == non_january_count + 10
    assert read_quarantine(spark, out_dir).filter("file_month = 1").isEmpty()
    assert (
        get_file_mtimes(out_dir / "trip_files/status=accepted/file_month=2")
        == february_mtimes
    )


def test_missing_month_file_raises(spark, messy_dir, tmp_path):
    for csv_dir in (None, write_csv_files(tmp_path, generate_messy_files())):
        with pytest.raises(MissingMonthError, match="month 3"):
            ingest_trip_files(spark, messy_dir, Study(months=(2, 4)), csv_dir=csv_dir)


def test_file_aggregation_respects_grouping_keys_and_month_range(spark, messy_dir):
    actual = aggregate_trip_files(
        spark, messy_dir, Study(months=(2, 2)), keys=["dropoff_zone"]
    ).collect()
    trips = run_reference_sql("clean_delivered_trips", messy_dir).to_pylist()
    expected = Counter(
        trip["dropoff_zone"] for trip in trips if trip["file_month"] == 2
    )
    assert {row.dropoff_zone: row.total_ride_count for row in actual} == expected


def test_csv_aggregation_and_audit_do_not_materialize_raw_lines(
    spark, tmp_path, monkeypatch
):
    files = generate_messy_files() | {
        "odd/trips_2024-06.csv": ["remarks", "none", "remarks"]
    }
    data_dir = write_messy_tables(
        tmp_path / "data", trip_lines=enumerate_file_lines(files)
    )
    csv_dir = write_csv_files(tmp_path / "csv", files)
    materialized = []
    monkeypatch.setattr(
        text_lines,
        "materialize",
        lambda *args: materialized.append(materialize(*args)) or materialized[-1],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        for job in (aggregate_trip_files, trip_file_audit):
            assert_same_rows(
                job(spark, data_dir, csv_dir=csv_dir),
                run_reference_sql(job.__name__, data_dir),
            )
    assert [df.count() for df in materialized] == [len(files)] * 2


def test_reload_interrupted_between_renames_does_not_lose_partition(
    spark, messy_dir, tmp_path
):
    out_dir = tmp_path / "out"
    ingest_trip_files(spark, messy_dir, out_dir=str(out_dir))
    corrected_dir = write_messy_tables(
        tmp_path / "data",
        trip_lines=enumerate_file_lines(
            {JANUARY_FILE: generate_messy_files()[JANUARY_FILE][:11]}
        ),
    )
    with stopping_at(
        Folder, "rename", lambda folder, name, new_name: name.startswith("_loads")
    ):
        ingest_trip_files(spark, corrected_dir, Study(months=(1, 1)), str(out_dir))
    assert read_trips(spark, str(out_dir), months=(1, 1)).count() == 10

    trips_df = ingest_trip_files(spark, messy_dir, Study(months=(2, 2)), str(out_dir))
    assert trips_df.filter("file_month = 1").count() == 10
    assert read_quarantine(spark, out_dir).filter("file_month = 1").isEmpty()

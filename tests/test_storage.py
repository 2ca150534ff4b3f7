from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.session import create_local_df
from fareloom.sources.monthly_table import MonthlyTable, previous_month
from fareloom.sources.output import OutputFolder
from fareloom.sources.storage import Folder, new_scratch_path
from tests.support import assert_same_rows, stopping_at

SCHEMA = "day date, rides bigint"
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


def make_stub_cluster_session(conf: dict):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "cells").startswith(
        "hdfs:///shared/fareloom/cells-"
    )
    assert new_scratch_path(session, "cells") != new_scratch_path(session, "cells")


def test_cluster_scratch_path_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_cluster_session({}), "cells")


def test_csv_export_round_trips_special_characters_and_archives_previous_output(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    df = create_local_df(
        spark,
        enumerate([' a, "b" ', "two\nlines", "", None, "back\\slash"]),
        "id int, text string",
    )
    output = OutputFolder(spark, str(tmp_path))
    output.write_csv("names", df.union(df))
    output.write_csv("names", df)
    assert_same_rows(output.read_csv("names", df.schema), df)
    assert (tmp_path / "notes.txt").read_text() == "mine"
    [archive_name] = output.children("_earlier")
    assert output.read_csv(f"_earlier/{archive_name}", df.schema).count() == 10


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: MonthlyTable(
        Folder(spark, str(tmp_path)), StructType.fromDDL(SCHEMA), "day"
    )


def add(table: MonthlyTable, batch_id: str, *rows) -> None:
    updates_df = create_local_df(table.folder.spark, rows, SCHEMA)
    table.upsert(
        batch_id,
        updates_df,
        lambda combined_df: combined_df.groupBy("day").agg(
            F.sum("rides").alias("rides")
        ),
    )


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(open_table):
    add(open_table(), "a", (JANUARY, 1), (FEBRUARY, 2))
    snapshot_df = open_table().read()
    for _ in range(2):
        add(open_table(), "b-2", (FEBRUARY, 10))

    table = open_table()
    assert dict(table.read().collect()) == {JANUARY: 1, FEBRUARY: 12}
    assert dict(snapshot_df.collect()) == {JANUARY: 1, FEBRUARY: 2}
    assert table.batches == ["a", "b-2"]
    assert [folder.rpartition("=")[2] for folder in table.superseded_folders()] == [
        "202402"
    ]


def test_uncommitted_batch_is_not_visible_and_can_be_retried(open_table):
    add(open_table(), "a", (JANUARY, 1))
    with stopping_at(Folder, "publish_text", lambda *_: True):
        add(open_table(), "b", (JANUARY, 10))
    assert dict(open_table().read().collect()) == {JANUARY: 1}
    add(open_table(), "b", (JANUARY, 10))
    assert dict(open_table().read().collect()) == {JANUARY: 11}


def test_previous_month_handles_year_boundary():
    assert [previous_month(key) for key in (202403, 202401)] == [202402, 202312]


def test_unowned_directory_cannot_be_claimed_or_discarded(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.claim("theirs")
    with pytest.raises(PermissionError):
        folder.discard("theirs")

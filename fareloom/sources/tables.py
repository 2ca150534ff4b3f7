"""Readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from fareloom.sources import schemas
from fareloom.sources.output import OutputFolder
from fareloom.study import MonthRange

# Output paths of CSV ingestion, relative to its target directory.
LOADED_LINES_DIR = "trip_files"
LOADED_TRIPS_DIR = f"{LOADED_LINES_DIR}/status=accepted"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_trips(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read trips, optionally filtered by ``file_month``. If set, ``file_column`` holds each row's source Parquet file.

    Reads ``trips.parquet``, falling back to the CSV ingestion output. If an interrupted load moved a month
    partition aside without replacing it, that month is read from the load's staged output.
    """
    folder = OutputFolder(spark, data_dir)

    def scan(table: str, scan_path: str) -> DataFrame:
        options = {} if scan_path == table else {"basePath": folder.path(table)}
        trips = (
            spark.read.schema(schemas.TRIPS_SCHEMA)
            .options(**options)
            .parquet(folder.path(scan_path))
        )
        relative_path = regexp_replace(
            "_metadata.file_path", rf"\A.*?/\Q{table.rpartition('/')[2]}\E(/|\z)", ""
        )
        return trips.withColumn(file_column, relative_path) if file_column else trips

    table = (
        LOADED_TRIPS_DIR
        if not folder.exists("trips.parquet") and folder.exists(LOADED_TRIPS_DIR)
        else "trips.parquet"
    )
    trips = scan(table, table)
    for partition_path, staged_path in folder.pending_replacements().items():
        if (
            staged_path
            and partition_path.startswith(table)
            and not folder.exists(partition_path)
        ):
            trips = trips.unionByName(scan(staged_path.rpartition("/")[0], staged_path))
    return trips if months is None else trips.filter(col("file_month").between(*months))

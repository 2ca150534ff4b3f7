"""Streaming file sources. Move files into the watched directory only after they are fully written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fareloom.sources.schemas import TRIPS_SCHEMA
from fareloom.sources.text_lines import CSV_SCAN_OPTIONS, with_file_metadata


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def watch_trips(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of trips from Parquet files."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(TRIPS_SCHEMA)
        .parquet(folder)
    )


def watch_csv_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read CSV files as a stream of lines. Each micro-batch contains complete files, so lines can be numbered."""
    return with_file_metadata(
        _build_stream_reader(spark, files_per_batch)
        .options(**CSV_SCAN_OPTIONS)
        .text(folder)
    )

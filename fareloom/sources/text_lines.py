"""Read raw CSV files as a table of numbered lines: ``file_name``, ``line_no`` and ``line_text``.

Spark's CSV reader applies one column order to all files and does not report line numbers for malformed records.
Reading the files as text first allows per-file headers and lets quarantined records reference their source line.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from fareloom.operators.joins import join_lookup
from fareloom.sources.storage import Folder, materialize
from fareloom.sources.trip_files import file_month, select_months
from fareloom.study import MonthRange

CSV_SCAN_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

_BLOCK_KEY = ["file_path", "file_block_start", "file_block_length"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their source file and block metadata."""
    return text.selectExpr(
        *(f"_metadata.{name}" for name in _BLOCK_KEY), "value AS line_text"
    )


@contextmanager
def steady_scans(spark: SparkSession) -> Iterator[None]:
    """Keep file scan partitioning deterministic within the context, even if the executor count changes."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is not None:
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_CONF)


def number_lines(
    raw_lines: DataFrame, csv_dir: str, months: MonthRange | None = None
) -> DataFrame:
    """Add 1-based line numbers per file, and file names relative to ``csv_dir``, to ``with_file_metadata`` output.

    Large files are split into blocks that are read in parallel. An initial scan counts the lines per block, and only
    these counts are materialized. A line number is the line's position in its block plus the line counts of the file's
    preceding blocks, so no text is copied or shuffled. Later scans must use the same partitioning, which
    ``steady_scans`` ensures; a mismatch raises an error instead of producing incorrect line numbers.
    """
    lines = raw_lines.withColumn("position", monotonically_increasing_id())
    blocks = lines.groupBy(_BLOCK_KEY).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    last_line_no = F.sum(expr("last - first + 1")).over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offset = (last_line_no - col("last")).alias("shift")
    block_offsets = materialize(
        blocks.select(
            "*", _relative_file_name(raw_lines.sparkSession, csv_dir), offset
        ),
        "blocks",
    )

    is_in_range = col("position").between(col("first"), col("last"))
    split_error = raise_error(
        concat(
            "file_path",
            lit(" is no longer divided as it was when its lines were counted"),
        )
    )
    line_no = (
        when(is_in_range, col("position") + col("shift"))
        .otherwise(split_error)
        .alias("line_no")
    )
    numbered_lines = join_lookup(lines, block_offsets, _BLOCK_KEY).select(
        "file_name", line_no, "line_text"
    )
    return select_months(numbered_lines, months, files=block_offsets)


def read_csv_lines(
    spark: SparkSession, csv_dir: str, months: MonthRange | None = None
) -> DataFrame:
    """Read all CSV files under ``csv_dir`` and apply ``number_lines``. Files outside ``months`` are not opened."""
    return number_lines(_scan_lines(spark, csv_dir, months), csv_dir, months)


def read_csv_in_place(
    spark: SparkSession, csv_dir: str, months: MonthRange | None = None
) -> DataFrame:
    """Read CSV lines for jobs that do not need line numbers, materializing only the headers.

    Every line, including the header, has ``line_no`` 0. Each header is also duplicated with ``line_no`` 1.
    """
    lines = _scan_lines(spark, csv_dir, months)
    first_blocks = lines.filter("file_block_start = 0").withColumn(
        "position", monotonically_increasing_id()
    )
    # The first row of each file is selected map-side, before any shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("file_path").orderBy("position")
    )
    first_lines = first_blocks.withColumn("place", row_number).filter("place = 1")
    headers = materialize(
        first_lines.select(
            "file_path", _relative_file_name(spark, csv_dir), "line_text"
        ),
        "headers",
    )
    unnumbered_lines = join_lookup(
        lines, headers.drop("line_text"), "file_path"
    ).withColumn("line_no", expr("0L"))
    all_lines = unnumbered_lines.unionByName(
        headers.withColumn("line_no", expr("1L")), allowMissingColumns=True
    )
    return select_months(
        all_lines.select("file_name", "line_no", "line_text"), months, files=headers
    )


def _scan_lines(
    spark: SparkSession, csv_dir: str, months: MonthRange | None
) -> DataFrame:
    text = spark.read.options(**CSV_SCAN_OPTIONS).text(csv_dir)
    if months is not None:
        text = text.filter(file_month(col("_metadata.file_name")).between(*months))
    return with_file_metadata(text)


def _relative_file_name(spark: SparkSession, csv_dir: str) -> Column:
    encoded_path = regexp_replace("file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    prefix = Folder(spark, csv_dir).absolute_path().rstrip("/") + "/"
    return substr(path, lit(len(prefix) + 1)).alias("file_name")

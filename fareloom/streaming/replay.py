"""Replay a stored table as a stream in a few micro-batches without copying it, regardless of its file count.

Manifests (called notices) are written to the watched directory, each listing some of the table's files and months.
A stream-static join of the manifests to the table yields the matching rows. The manifests also track processed files.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from fareloom.sources.storage import materialize, temporary_tables
from fareloom.streaming.live import StreamingJob

log = logging.getLogger(__name__)

NOTICES_DIR = "notices"
_NOTICE_KEY = ["notice_file", "notice_month"]
_SCHEMA = "notice_file string, notice_month int, notice_rows bigint"
_NO_MONTH = 0


class ChangedInputError(ValueError):
    """Raised when the row count of an already processed file has changed."""


def replay(
    job: StreamingJob,
    df: DataFrame,
    file_col: Column,
    month_col: Column,
    max_batches: int,
) -> None:
    """Run a job on the rows of all unprocessed (file, month) pairs in at most ``max_batches`` micro-batches.

    A manifest is published only after the previous one is processed, so each micro-batch scans only its own months.
    """
    spark, out = df.sparkSession, job.out
    keyed_df = df.withColumns(
        {"notice_file": file_col, "notice_month": coalesce(month_col, lit(_NO_MONTH))}
    )

    def process_months(months: list[int]) -> None:
        manifests = (
            spark.readStream.schema(_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(out.path(NOTICES_DIR))
        )
        job.catch_up(
            keyed_df.filter(month_col.isin(months) | month_col.isNull())
            .join(manifests, _NOTICE_KEY)
            .select(*df.columns)
        )

    published_manifests = out.children(NOTICES_DIR)
    if published_manifests:
        process_months(
            _collect_notice_months(
                out.read_table(f"{NOTICES_DIR}/{published_manifests[-1]}", _SCHEMA)
            )
        )
    with temporary_tables(spark):
        unprocessed_files = _find_unprocessed_files(
            keyed_df, out.read_table(NOTICES_DIR, _SCHEMA)
        )
        months = _collect_notice_months(unprocessed_files)
        months_per_batch = max(1, math.ceil(len(months) / max_batches))
        for manifest_id, start in enumerate(
            range(0, len(months), months_per_batch), len(published_manifests)
        ):
            batch_months = months[start : start + months_per_batch]
            out.write_table(
                "_next_notice",
                unprocessed_files.filter(col("notice_month").isin(batch_months)),
            )
            out.rename("_next_notice", f"{NOTICES_DIR}/notice={manifest_id:08d}")
            process_months(batch_months)


def _collect_notice_months(manifests: DataFrame) -> list[int]:
    return sorted(
        row[0] for row in manifests.select("notice_month").distinct().collect()
    )


def _find_unprocessed_files(keyed_df: DataFrame, manifests: DataFrame) -> DataFrame:
    current_counts = keyed_df.groupBy(_NOTICE_KEY).agg(count("*").alias("notice_rows"))
    joined_counts = materialize(
        current_counts.join(
            manifests.selectExpr(*_NOTICE_KEY, "notice_rows AS taken"),
            _NOTICE_KEY,
            "full",
        ),
        "files",
    )
    changed_file, num_missing_files = joined_counts.agg(
        F.min(when(col("taken") != col("notice_rows"), col("notice_file"))),
        count_if(isnull("notice_rows")),
    ).first()
    if changed_file is not None:
        raise ChangedInputError(
            f"{changed_file or 'the table'} has changed since it was streamed; use a new folder"
        )
    if num_missing_files:
        log.warning(
            "%d streamed files are no longer in the table; their rows stay in the result",
            num_missing_files,
        )
    return joined_counts.filter(isnull("taken")).drop("taken")

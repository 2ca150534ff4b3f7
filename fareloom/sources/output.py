"""Output directory management for a job's tables, exports and models."""

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.session import run_concurrently, create_local_df
from fareloom.sources.storage import Folder, new_scratch_path

log = logging.getLogger(__name__)

# RFC 4180 with a header. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Archive directory for outputs that have been replaced.
PREVIOUS_RESULTS_DIR = "_earlier"

SETTINGS_FILE = "_settings.txt"

# Write-ahead log that holds a replacement plan until it has been fully applied.
PENDING_PLAN_FILE = "_replacing.json"


class OutputFolder(Folder):
    """A job's output directory, with one named subdirectory per output.

    Overwriting an output archives its previous contents under ``_earlier`` instead of deleting them,
    so a failed run or a mistyped path never causes data loss.
    """

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> "OutputFolder":
        """Return an output folder at ``out_dir``, defaulting to a new scratch path on shared storage."""
        folder = cls(spark, out_dir or new_scratch_path(spark, job_name))
        log.info("%s writes to %s", job_name, folder.root)
        return folder

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested output folder for one step of a larger job."""
        return OutputFolder(self.spark, self.path(name))

    def vacate(self, name: str) -> str:
        """Archive any existing output at ``name``, then claim and return the path."""
        if self.exists(name):
            self.rename(name, f"{PREVIOUS_RESULTS_DIR}/{name}-{uuid.uuid4().hex[:8]}")
        return self.claim(name)

    def replace_together(self, replacements: Mapping[str, str | None]) -> None:
        """Replace each target with its staged output, or just archive it if it maps to ``None``.

        The plan is written first, so ``finish_replacing`` can resume it if the job is interrupted.
        """
        self.finish_replacing()
        self.publish_text(PENDING_PLAN_FILE, json.dumps(replacements))
        self.finish_replacing()

    def pending_replacements(self) -> dict[str, str | None]:
        """Return the planned replacements that have not been applied yet."""
        plan = (
            json.loads(self.read_text(PENDING_PLAN_FILE))
            if self.exists(PENDING_PLAN_FILE)
            else {}
        )
        return {
            name: staged_path
            for name, staged_path in plan.items()
            if self.exists(staged_path or name)
        }

    def finish_replacing(self) -> None:
        """Apply any pending replacements and archive the plan."""
        for name, staged_path in self.pending_replacements().items():
            self.vacate(name)
            if staged_path:
                self.rename(staged_path, name)
        self.vacate(PENDING_PLAN_FILE)

    def reserve_for(self, *settings: object) -> None:
        """Record or validate a restartable job's settings, so output from different settings is never reused."""
        settings_text = "".join(f"{setting}\n" for setting in settings)
        if not self.exists(SETTINGS_FILE):
            self.publish_text(SETTINGS_FILE, settings_text)
        elif self.read_text(SETTINGS_FILE) != settings_text:
            raise ValueError(
                f"{self.path(SETTINGS_FILE)} shows a run with other settings; use a new folder"
            )

    def is_finished(self, name: str) -> bool:
        """Return whether a table, export or ``once`` step has a ``_SUCCESS`` marker."""
        return self.exists(f"{name}/_SUCCESS")

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.vacate(name), partitionBy=list(partition_by))
        return self.read_table(name, df.schema)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table. If a schema is given, a missing table is returned as an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        if not self.exists(name):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and write a table of a restartable job, or reuse it if an earlier run completed it."""
        if self.is_finished(name):
            log.info("keeping %s", self.path(name))
            return self.read_table(name)
        return self.write_table(name, build_fn())

    def once(self, name: str, write_fn: Callable[[], object]) -> None:
        """Populate a subdirectory unless it is already marked complete. ``write_fn`` must be idempotent."""
        if self.is_finished(name):
            log.info("keeping %s", self.path(name))
            return
        write_fn()
        if not self.is_finished(name):
            self.publish_text(f"{name}/_SUCCESS", "")

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Export a DataFrame as CSV. Every part file has a header, and part numbers follow the row order."""
        df.write.options(
            **CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
        ).csv(self.vacate(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV export with the given schema."""
        # Empty fields are null for any ``nullValue``; the default would also turn quoted empty strings into nulls.
        reader = self.spark.read.schema(schema).options(**CSV_DIALECT)
        return reader.csv(self.path(name), multiLine=True, nullValue="\0")

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Export independent reports as CSV concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write_csv, name, df) for name, df in reports.items()],
        )

    def save_model(self, name: str, model: PipelineModel) -> None:
        """Save a fitted pipeline model, including its preprocessing stages."""
        model.save(self.vacate(name))

    def load_model(self, name: str) -> PipelineModel:
        """Load a saved pipeline model."""
        return PipelineModel.load(self.path(name))

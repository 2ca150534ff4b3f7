"""A month-partitioned Parquet table with atomic, idempotent batch upserts.

Overwriting a partition in place is unsafe: a failure mid-write loses the partition, and a failure just after
the write lets a restart apply the same batch twice. Instead, each batch writes its changed partitions to a
new directory, then publishes a commit file listing every partition's location and the latest batch IDs.
Files are immutable, so readers always see a consistent snapshot. A writer deletes its own versions once
its recent commits no longer reference them; it never deletes files written by earlier runs.
"""

import json
import uuid
from collections import deque
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareloom.session import create_local_df
from fareloom.sources.storage import Folder

# Only recent batches can be replayed, so older batch IDs are dropped.
MAX_TRACKED_BATCHES = 1000


def month_key(date_col: Column | str) -> Column:
    """Return the yyyyMM integer key of a date, such as 202403."""
    return F.year(date_col) * 100 + F.month(date_col)


def previous_month(key: int) -> int:
    """Return the key of the previous month."""
    year, month = divmod(key, 100)
    return key - 1 if month > 1 else (year - 1) * 100 + 12


def collect_month_keys(df: DataFrame, date_col: Column | str) -> set[int]:
    """Collect the distinct month keys of a date column."""
    return {row[0] for row in df.select(month_key(date_col)).distinct().collect()}


class MonthlyTable:
    """A versioned table partitioned by the month of a date column. Concurrent writers are not supported.

    A DataFrame returned by ``read`` stays valid until ``retained_versions`` more batches have been committed.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        date_column: str,
        retained_versions: int = 10,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.date_column = date_column
        commits = folder.children("commits")
        latest = (
            json.loads(folder.read_text(f"commits/{commits[-1]}"))
            if commits
            else {"batches": [], "months": {}}
        )
        self.batches: list[str] = latest["batches"]
        self._number = int(commits[-1].removesuffix(".json")) + 1 if commits else 0
        self._locations = {
            int(month): location for month, location in latest["months"].items()
        }
        self._recent: deque[dict[int, str]] = deque(maxlen=retained_versions)

    def read(self, months: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given months."""
        selected_months = (
            self._locations.keys()
            if months is None
            else self._locations.keys() & set(months)
        )
        if not selected_months:
            return create_local_df(self.folder.spark, [], self.schema)
        paths = [
            self.folder.path(self._locations[month])
            for month in sorted(selected_months)
        ]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def upsert(
        self,
        batch_id: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch into the affected partitions, skipping it if it is already committed.

        ``merge_fn`` receives the union of those partitions' existing and new rows and returns one row per key.
        ``updates_df`` is evaluated twice, so it should be backed by files.
        """
        if batch_id not in self.batches:
            existing_df = self.read(collect_month_keys(updates_df, self.date_column))
            self.replace_months(batch_id, merge_fn(existing_df.unionByName(updates_df)))

    def replace_months(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the month partitions present in ``df`` and record the batch ID in one atomic commit."""
        version = f"data/{self._number:08d}-{uuid.uuid4().hex[:8]}"
        keyed_df = df.select(
            *self.schema.names, month_key(self.date_column).alias("month_key")
        )
        keyed_df.hint("rebalance", "month_key").write.partitionBy("month_key").parquet(
            self.folder.claim(version)
        )

        new_locations = {
            int(name.partition("=")[2]): f"{version}/{name}"
            for name in self.folder.children(version)
        }
        state = {
            "batches": [*self.batches, batch_id][-MAX_TRACKED_BATCHES:],
            "months": self._locations | new_locations,
        }
        commit_file = f"commits/{self._number:08d}.json"
        self.folder.claim(commit_file)
        self.folder.publish_text(
            commit_file, json.dumps(state, indent=1, sort_keys=True)
        )
        self.batches, self._locations, self._number = (
            state["batches"],
            state["months"],
            self._number + 1,
        )
        self._recent.append(self._locations)
        self._expire()

    def _expire(self) -> None:
        for commit_file in self.folder.claimed("commits")[: -len(self._recent)]:
            self.folder.discard(commit_file)
        live_versions = {
            location.rpartition("/")[0]
            for locations in self._recent
            for location in locations.values()
        }
        for version in set(self.folder.claimed("data")) - live_versions:
            self.folder.discard(version)

    def superseded_folders(self) -> list[str]:
        """List partition directories not in the current snapshot. They can be deleted once no job is running."""
        versions = [f"data/{version}" for version in self.folder.children("data")]
        all_locations = {
            f"{version}/{month}"
            for version in versions
            for month in self.folder.children(version)
        }
        return [
            self.folder.path(location)
            for location in sorted(all_locations - set(self._locations.values()))
        ]

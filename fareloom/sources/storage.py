"""File system utilities for the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave that unset; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/fareloom/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="fareloom-")


def materialize(df: DataFrame, prefix: str, persistent: bool = False) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, truncating its lineage.

    Unlike a cache, the files survive executor loss, so nothing is recomputed from the raw trips. Spark also
    gets accurate size statistics. A ``persistent`` copy is not cleaned up by ``temporary_tables``.
    """
    spark = df.sparkSession
    root = None if persistent else _temporary_root.get()
    path = (
        f"{root}/{prefix}-{uuid.uuid4().hex}"
        if root
        else new_scratch_path(spark, prefix)
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized within the context."""
    parent, _, name = new_scratch_path(spark, "temporary").rpartition("/")
    folder = Folder(spark, parent)
    token = _temporary_root.set(folder.claim(name))
    try:
        yield
    finally:
        _temporary_root.reset(token)
        folder.discard(name)


class Folder:
    """A thin Hadoop FileSystem wrapper for a directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed: set[str] = set()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def qualified_path(self, name: str) -> str:
        """Return the fully qualified path of an entry, including scheme and authority."""
        return self._files.makeQualified(self._entry(name)).toString()

    def absolute_path(self) -> str:
        """Return this directory's absolute path, without scheme or authority."""
        return self._files.makeQualified(self._hadoop_path(self.root)).toUri().getPath()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._entry(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )
        return sorted(child for child in names if not child.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        self._files.mkdirs(self._entry(new_name).getParent())
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(
                f"could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def claim(self, name: str) -> str:
        """Register a new entry as owned by this instance, so ``discard`` can delete it, and return its path."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        self._claimed.add(name)
        return self.path(name)

    def claimed(self, parent: str) -> list[str]:
        """Return the sorted entries directly under ``parent`` that this instance has claimed and not discarded."""
        return sorted(
            name for name in self._claimed if name.rpartition("/")[0] == parent
        )

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Only entries claimed by this instance can be deleted."""
        if name not in self._claimed:
            raise PermissionError(f"{self.path(name)} was not made by this run")
        self._files.delete(self._entry(name), True)
        self._claimed.discard(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))

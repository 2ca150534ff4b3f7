"""Shared operator utilities for running Arrow UDFs, sizing partitions and preparing broadcast joins."""

import io
import math
import zipfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from fareloom.sources.storage import Folder, materialize, new_scratch_path

BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 24
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip archive so Python workers can import it without having it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("fareloom"), "fareloom"):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.publish_bytes("fareloom-tasks.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(folder.qualified_path("fareloom-tasks.zip"))
    _contexts_with_library.add(spark.sparkContext)


@lru_cache(maxsize=1)
def kept_by_worker(build: Callable[..., T], *arguments: Hashable) -> T:
    """Return ``build(*arguments)``, cached across tasks. Each worker has one cache entry, shared by all operators."""
    return build(*arguments)


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _call_and_release_memory(function: Callable[..., T], *arguments, **kwargs) -> T:
    result = function(*arguments, **kwargs)
    _release_memory()
    return result


def map_batches(
    rows: DataFrame, function: Callable[..., Batches], schema: str, **arguments
) -> DataFrame:
    """Apply ``function(batches, **arguments)`` to each partition's Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from function(batches, **arguments)
        _release_memory()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[..., pa.Table],
    schema: str | StructType,
    **arguments,
) -> DataFrame:
    """Apply ``function(table, **arguments)`` to each group. The grouping key must keep group sizes bounded."""
    ship_library(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(
        lambda table: function(table, **arguments), schema
    )


def map_column(
    values: Column, function: Callable[..., pa.Array], kind: str, **arguments
) -> Column:
    """Apply ``function(array, **arguments)`` to each batch of a column, as an Arrow UDF with return type ``kind``."""
    ship_library(SparkSession.active())
    return arrow_udf(
        lambda array: _call_and_release_memory(function, array, **arguments), kind
    )(values)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, amount: int, per_bucket: int) -> int:
    """Return the bucket count for a target size of ``per_bucket``, but no fewer than the shuffle partition count."""
    return max(shuffle_partitions(spark), math.ceil(amount / per_bucket))


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed bucket id."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def total(rows: DataFrame, amount: Column) -> int:
    """Return the sum of an integer expression, or 0 for an empty DataFrame."""
    return rows.agg(F.sum(amount)).first()[0] or 0


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches and enable shuffle file cleanup for writes within this context."""
    original_settings = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_SETTINGS}
    try:
        for name, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def store(rows: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and read it back."""
    with lean_writes(rows.sparkSession):
        return materialize(rows, label, lasting)


def _field_bytes(field: StructField) -> Column:
    column = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(column), lit(0))
    if isinstance(data_type, ArrayType):
        element_bytes = (
            8 * (len(data_type.elementType) + 2)
            if isinstance(data_type.elementType, StructType)
            else 8
        )
        return 16 + element_bytes * coalesce(array_size(column), lit(0)).cast("long")
    return lit(8 * (len(data_type) + 2) if isinstance(data_type, StructType) else 8)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame's estimated in-memory size is at most ``BROADCAST_BYTES``.

    Columns may be scalars, structs of numbers, or arrays of numbers or of such structs.
    """
    return (
        total(df, sum(map(_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES)))
        <= BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits. Otherwise, AQE handles skew in the shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits."""
    return broadcast_if_small(store(rows, label))

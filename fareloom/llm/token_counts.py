"""Per-document token counts for flat, unindexed token files.

Each file is a raw array of token ids with a separator after each document. Tasks read it in parallel blocks and
locate each block's separators with one vectorized comparison. A prefix scan over per-block document counts and
last end offsets then gives the ordinal and start offset of each block's first document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

from fareloom.llm.runtime import Batches, bucket_count, map_batches, total
from fareloom.sources.storage import materialize

_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the path and length of each file in a directory or matching a glob, without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(col("_metadata.file_path").alias("path"), "length")
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 2**22
) -> DataFrame:
    """Return path, ordinal, start, n_tokens and terminated for each document in ``files`` (path, length in bytes).

    Paths must be URIs that PyArrow can open on the executors, and ``dtype`` is the NumPy dtype of a token id.
    ``ordinal`` is the document's zero-based index in its file and ``start`` is its token offset. ``n_tokens``
    excludes the separator, so it is 0 for an empty document. A document may span any number of blocks. Tokens
    after a file's last separator form a document with ``terminated`` set to false.

    Empty files and rows with a null path or length are skipped, paths are deduplicated, and other columns are
    ignored. A file length that is not a multiple of the token id size raises an error.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    truncation_error = raise_error(
        concat("path", lit(f" does not hold whole ids of {bytes_per_token} bytes"))
    )
    token_count = when(
        col("length") % bytes_per_token == 0, expr(f"length div {bytes_per_token}")
    ).otherwise(truncation_error)
    file_sizes = materialize(
        files.filter(col("path").isNotNull() & (col("length") > 0))
        .groupBy("path")
        .agg(F.max("length").alias("length"))
        .select("path", token_count.alias("tokens")),
        "token-files",
    )
    num_partitions = bucket_count(
        files.sparkSession,
        total(file_sizes, col("tokens")),
        _BLOCKS_PER_TASK * block_tokens,
    )
    blocks = file_sizes.withColumn(
        "block", explode(sequence(lit(0), col("tokens") - 1, lit(block_tokens)))
    )
    document_ends = materialize(
        map_batches(
            blocks.repartition(num_partitions, "path", "block"),
            _find_document_ends,
            "path string, tokens long, block long, documents long, last_end long, ends array<long>",
            separator=separator,
            dtype=np.dtype(dtype),
            block_tokens=block_tokens,
        ),
        "separators",
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = document_ends.select(
        "path",
        "block",
        coalesce(F.sum("documents").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    spans = transform(
        "ends",
        lambda end, index: struct(
            (col("documents_before") + index).alias("ordinal"),
            (coalesce(get("ends", index - 1), col("end_before")) + 1).alias("start"),
            end.alias("end"),
        ),
    )
    return (
        document_ends.join(block_offsets, ["path", "block"])
        .select("path", "tokens", inline(spans))
        .select(
            "path",
            "ordinal",
            "start",
            (col("end") - col("start")).alias("n_tokens"),
            (col("end") < col("tokens")).alias("terminated"),
        )
    )


def _find_document_ends(
    batches: Batches, separator: int, dtype: np.dtype, block_tokens: int
) -> Batches:
    """Yield one row per block that contains a document boundary: a separator or the end of the file."""
    for batch in batches:
        for row in batch.to_pylist():
            size = min(block_tokens, row["tokens"] - row["block"])
            file_system, path = pyarrow.fs.FileSystem.from_uri(row["path"])
            with file_system.open_input_file(path) as file:
                ids = np.frombuffer(
                    file.read_at(size * dtype.itemsize, row["block"] * dtype.itemsize),
                    dtype,
                    size,
                )
            ends = row["block"] + np.flatnonzero(ids == separator)
            if row["block"] + size == row["tokens"] and ids[-1] != separator:
                ends = np.append(ends, row["tokens"])
            if len(ends):
                yield pa.RecordBatch.from_pylist(
                    [row | {"documents": len(ends), "last_end": ends[-1], "ends": ends}]
                )

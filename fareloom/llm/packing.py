"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by bin completion. This
wastes about half a sequence per pool, so underfilled sequences are regrouped across pools and repacked.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from fareloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from fareloom.llm.bin_completion import complete_bins
from fareloom.llm.runtime import Batches, hash_bucket, map_batches, map_groups
from fareloom.llm.tokenizing import WORKING_BYTES, get_encoder, broadcast_tokenizer
from fareloom.sources.storage import materialize

SEQUENCE_LENGTH = 4096


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    max_length: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    working_bytes: int = WORKING_BYTES,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` and split documents longer than ``max_length``.

    Returns doc_id, piece, start, length and ids, with ids encoded as little-endian uint32. A null or empty
    text produces one piece containing ``end_id``; a long text produces as many as needed. Duplicate rows and rows
    with a null id each produce their own pieces. Other columns are ignored. Empty input produces no pieces.
    ``working_bytes`` trades task memory against speed and does not affect the result.
    """
    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"),
        _tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        end_id=end_id,
        max_length=max_length,
        working_bytes=working_bytes,
    )


def pack(
    pieces: DataFrame,
    max_length: int = SEQUENCE_LENGTH,
    pool_size: int = 4096,
    max_fillings: int = 4096,
) -> DataFrame:
    """Bin-pack ``pieces`` by ``length``, assigning each row a ``sequence_id`` and a contiguous ``offset``.

    Each pool has about ``pool_size`` rows. Its search evaluates at most ``max_fillings`` bin completions before
    returning the best packing found. Every row is assigned, including duplicates; rows of equal length are
    ordered by content hash. All columns are preserved, but existing sequence_id and offset columns are replaced.
    A length that is null or outside 1 to ``max_length`` raises an error. Empty input produces no sequences.

    Sequences that are not full and are at or below their pool's average load are repacked across pools until
    they fit in a single pool or a pass brings no improvement. A pass never increases the sequence count.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), col("length").cast("long")
    )
    materialized = materialize(rows.withColumn("tie", xxhash64("row")), "pieces")
    num_pools = max(1, math.ceil(materialized.count() / pool_size))
    # Salt the hash with the file row index so that large numbers of identical rows do not skew the pools.
    pooled = materialized.withColumn(
        "pool", hash_bucket(num_pools, "tie", "_metadata.row_index")
    )
    schema = StructType(
        [materialized.schema[name] for name in ("row", "length", "tie")]
    )
    schema.add("sequence_id", LongType()).add("offset", LongType()).add(
        "is_underfilled", BooleanType()
    )
    is_underfilled = col("is_underfilled")
    is_first = col("offset") == 0
    finalized_dfs = []
    pool_id_offset = 0
    prev_num_underfilled = math.inf
    while True:
        packed = map_groups(
            pooled,
            "pool",
            _pack_pool,
            schema,
            max_length=max_length,
            max_fillings=max_fillings,
        )
        if num_pools == 1:
            break
        packed = materialize(packed, "sequences")
        counts = packed.agg(
            count_if(is_first),
            count_if(is_first & is_underfilled),
            count_if(is_underfilled),
        )
        num_sequences, num_underfilled, num_rows_to_repack = counts.first()
        if num_sequences == prev_num_underfilled or num_underfilled < 2:
            break
        finalized_dfs.append(packed.filter(~is_underfilled))
        # Pool ids must be unique across passes because each sequence id embeds its pool id.
        pool_id_offset += num_pools
        num_pools = math.ceil(num_rows_to_repack / pool_size)
        prev_num_underfilled = num_underfilled
        pooled = packed.filter(is_underfilled).withColumn(
            "pool", pool_id_offset + hash_bucket(num_pools, "sequence_id")
        )
    return reduce(DataFrame.unionByName, [*finalized_dfs, packed]).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, ids, doc_ids and offsets."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_batches(
    batches: Batches,
    tokenizer: Broadcast,
    end_id: int,
    max_length: int,
    working_bytes: int,
) -> Batches:
    encoder = get_encoder(tokenizer.value, working_bytes=working_bytes)
    for batch in split_text_batches(batches, encoder.slice_bytes):
        ids, offsets = encoder.encode(batch["text"], end_id)
        piece_counts = -(-np.diff(offsets) // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            offsets[doc_indices] + piece_indices * max_length, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(ids, piece_offsets),
            }
        )


def _pack_pool(pool: pa.Table, max_length: int, max_fillings: int) -> pa.Table:
    pool = pool.sort_by([("length", "ascending"), ("tie", "ascending")])
    lengths = pool["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > max_length:
        raise ValueError(f"every piece needs a length from 1 to {max_length}")
    bins = complete_bins(lengths.tolist(), max_length, max_fillings)
    if "sequence_id" in pool.column_names:
        previous_bins = pool.group_by("sequence_id", use_threads=False).aggregate(
            [("length", "list")]
        )
        bins = min(bins, sorted(previous_bins["length_list"].to_pylist()), key=len)
    loads = np.array([sum(sizes) for sizes in bins])
    piece_counts = np.array([len(sizes) for sizes in bins])
    packed_lengths = np.concatenate(bins)
    starts = lengths_to_offsets(packed_lengths)[:-1]
    offsets = starts - np.repeat(
        starts[lengths_to_offsets(piece_counts)[:-1]], piece_counts
    )
    sequence_ids = (pool["pool"][0].as_py() << 32) + np.repeat(
        np.arange(len(bins)), piece_counts
    )
    length_order = np.argsort(packed_lengths, kind="stable")
    is_underfilled = np.repeat(
        (loads < max_length) & (loads <= loads.mean()), piece_counts
    )
    assignments = {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "is_underfilled": is_underfilled,
    }
    passthrough_columns = {name: pool[name] for name in ("row", "length", "tie")}
    return pa.table(
        passthrough_columns
        | {name: values[length_order] for name, values in assignments.items()}
    )

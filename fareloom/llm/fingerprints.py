"""Document fingerprints based on content-defined chunking (Xia et al., 2016).

A rolling gear hash determines chunk boundaries, so an insertion only moves nearby boundaries. Chunking is
normalised: the hash threshold is stricter before the target size than after it, which narrows the chunk size
distribution. A fingerprint is a sorted set of chunks, each encoded as a long with the digest in the high 48
bits and the length in the low 16. ``fingerprint`` and ``containment`` are column expressions, so they need no
shuffle, give the same result for duplicate rows, ignore other columns and work on empty DataFrames.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    lit,
    size,
    try_divide,
)

from fareloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    iter_row_slices,
    sort_and_deduplicate_lists,
)
from fareloom.llm.runtime import map_column

GEAR_BITS = 16
GEAR = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) % 2**GEAR_BITS for byte in range(256)],
    np.uint16,
)
LENGTH_BITS = 16

_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum (``least``), target (``usual``) and maximum (``most``) chunk sizes in bytes.

    ``normalisation`` is the number of bits by which the hash threshold is tightened before the target size
    and relaxed after it.
    """

    least: int = 16
    usual: int = 64
    most: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if not GEAR_BITS <= self.least <= self.usual <= self.most < 2**LENGTH_BITS:
            raise ValueError(
                f"chunk sizes must rise from at least {GEAR_BITS} to below {2**LENGTH_BITS}"
            )

    @property
    def strict_limit(self) -> int:
        return (2**GEAR_BITS // self.usual) >> self.normalisation

    @property
    def loose_limit(self) -> int:
        return (2**GEAR_BITS // self.usual) << self.normalisation


def fingerprint(text: Column, chunking: ChunkingConfig = ChunkingConfig()) -> Column:
    """Return the chunk set of the full UTF-8 text, without truncation. Null or empty text gives an empty array."""
    return map_column(text, _compute_fingerprints, "array<long>", chunking=chunking)


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of bytes in ``query`` whose chunks also appear in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def _sum_chunk_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(2**LENGTH_BITS - 1),
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte. Each byte is shifted out after ``GEAR_BITS`` steps."""
    hashes = GEAR[data]
    window_size = 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, chunking: ChunkingConfig
) -> np.ndarray:
    """Return every chunk's start offset plus the final end offset. Each iteration advances all texts by one chunk."""
    hashes = _gear_hashes(data)
    strict_candidates, loose_candidates = (
        np.append(np.flatnonzero(hashes < limit) + 1, len(data) + chunking.most)
        for limit in (chunking.strict_limit, chunking.loose_limit)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    starts, ends = text_offsets[:-1], text_offsets[1:]
    while len(starts):
        next_strict = strict_candidates[
            strict_candidates.searchsorted(starts + chunking.least)
        ]
        next_loose = loose_candidates[
            loose_candidates.searchsorted(starts + chunking.usual)
        ]
        boundaries = np.minimum(
            np.minimum(next_strict, next_loose), starts + chunking.most
        )
        in_bounds = boundaries < ends
        starts = boundaries[in_bounds]
        ends = ends[in_bounds]
        is_boundary[starts] = True
    return np.flatnonzero(is_boundary)


def _compute_fingerprints(texts: pa.Array, chunking: ChunkingConfig) -> pa.Array:
    batches = [pa.array([], pa.list_(pa.int64()))]
    for row_slice in iter_row_slices(texts, _SLICE_BYTES):
        data, text_offsets = flatten_bytes(texts[row_slice])
        boundaries = chunk_offsets(data, text_offsets, chunking)
        chunks = to_binary_array(data, boundaries).to_numpy(zero_copy_only=False)
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        ).view(np.int64)
        batches.append(
            to_list_array(
                *sort_and_deduplicate_lists(
                    digests << LENGTH_BITS | np.diff(boundaries),
                    boundaries.searchsorted(text_offsets),
                )
            )
        )
    return pa.concat_arrays(batches)

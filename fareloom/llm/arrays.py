"""NumPy views of Arrow batches for vectorized text processing within tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_row_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound a task's working memory."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per offset-delimited segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per offset-delimited segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return pc.list_flatten(values).to_numpy(), lengths_to_offsets(
        pc.list_value_length(values).to_numpy()
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a mask of run starts, return a mask of the rows in runs longer than one row."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def filter_lists(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter flattened lists by a boolean mask, returning the selected values and new offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], indices.searchsorted(offsets)


def sort_and_deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each flattened list in place, then return the deduplicated lists and their new offsets."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = run_start_mask(values)
    is_first_occurrence[offsets[offsets < len(values)]] = True
    return filter_lists(values, offsets, is_first_occurrence)


def pack_by_bucket(
    key: str, buckets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Group entries into one row per bucket, packing each column's entries into a binary value.

    This cuts the shuffle cost per entry from a full Spark row to a few bytes. Order within a bucket is preserved.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    sorted_buckets = buckets[order]
    starts = np.flatnonzero(run_start_mask(sorted_buckets))
    offsets = np.append(starts, len(sorted_buckets))
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return {key: pa.array(sorted_buckets[starts].astype(np.int64)), **packed}


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> np.ndarray:
    """Unpack binary values into a flat array of ``dtype``."""
    return flatten_bytes(values)[0].view(dtype)


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of 64-bit values."""
    hashes = ~left
    hashes *= _ODD_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes *= _ODD_MULTIPLIER
    hashes += right
    return hashes


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Reduce every sliding window of ``width`` positions in a logarithmic number of passes.

    Each input value already aggregates ``covered`` positions. The two halves combined in the last pass may overlap.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
    return (data != 32) & (data - np.uint8(9) > 4)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges and dictionary-encoded vocabulary indices."""

    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes selected by ``word_mask``. Words never cross text boundaries."""
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        encoded = to_binary_array(
            data[word_mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            starts,
            ends,
            np.searchsorted(starts, offsets),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )

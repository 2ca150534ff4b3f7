"""Build, scan and merge sparse suffix arrays within a single task.

Only anchor suffixes are sorted. A text window's anchor is the position of its smallest 8-byte hash (its
minimizer), so identical windows have anchors at the same offset. An anchor is at least ``SUFFIX_BYTES`` bytes
before the end of its window, and suffixes are sorted by their first ``SUFFIX_BYTES`` bytes, so identical windows
produce entries that sort together.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fareloom.llm.arrays import (
    chain_hashes,
    reduce_windows,
    duplicate_run_mask,
    run_start_mask,
)

SUFFIX_BYTES = 40

# Each entry holds a suffix, its document, its position, and the run of consecutive windows it anchors.
ENTRY_DTYPE = np.dtype(
    [
        ("suffix", f"S{SUFFIX_BYTES}"),
        ("doc_id", "<i8"),
        ("text_hash", "<i4"),
        ("position", "<i4"),
        ("lead", "<i4"),
        ("windows", "<i4"),
    ]
)

_WINDOWS_PER_STEP = 2**16
_ENTRIES_PER_ARRAY = 2**17
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def eight_byte_words(data: np.ndarray) -> np.ndarray:
    """Return a view of each 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def suffix_hashes(entries: np.ndarray) -> np.ndarray:
    words = (
        np.ascontiguousarray(entries["suffix"])
        .view("<u8")
        .reshape(len(entries), SUFFIX_BYTES // 8)
    )
    hashes = words[:, 0]
    for column in [*words.T[1:], words[:, 0]]:
        hashes = chain_hashes(hashes, column)
    return hashes


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the anchor, first window position and window count for each run of a text's windows sharing an anchor."""
    candidates_per_window = length - SUFFIX_BYTES + 1
    position_bits = np.uint64((_WINDOWS_PER_STEP + length).bit_length())
    position_mask = (np.uint64(1) << position_bits) - np.uint64(1)
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        num_windows = min(_WINDOWS_PER_STEP, len(data) - length + 1 - start)
        keys = (
            eight_byte_words(
                data[start : start + num_windows + candidates_per_window + 6]
            )
            * _HASH_MULTIPLIER
        )
        keys &= ~position_mask
        keys |= np.arange(len(keys), dtype=np.uint64)
        minimizers = reduce_windows(keys, candidates_per_window, np.minimum)

        is_run_start = run_start_mask(minimizers)
        boundaries = np.concatenate((offsets, offsets - length + 1)) - start
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
        run_starts = np.flatnonzero(is_run_start)
        anchors = (minimizers[run_starts] & position_mask).astype(np.int64)
        runs = np.stack(
            (
                anchors + start,
                run_starts + start,
                np.diff(run_starts, append=num_windows),
            )
        )
        yield runs[
            :, runs[1] + length <= offsets[offsets.searchsorted(runs[1], "right")]
        ]


def iter_sorted_anchors(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    text_hashes: np.ndarray,
    length: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield suffix arrays for the texts' ``length``-byte windows, along with each entry's first window position.

    Arrays are flushed by entry count because periodic text produces an anchor in every period.
    """
    pending: list[np.ndarray] = []
    for runs in _anchor_runs(data, offsets, length):
        pending.append(runs)
        if sum(chunk.shape[1] for chunk in pending) >= _ENTRIES_PER_ARRAY:
            yield _build_suffix_array(
                data, offsets, doc_ids, text_hashes, np.hstack(pending)
            )
            pending = []
    if pending:
        yield _build_suffix_array(
            data, offsets, doc_ids, text_hashes, np.hstack(pending)
        )


def _build_suffix_array(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    text_hashes: np.ndarray,
    runs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    anchors, run_starts, window_counts = runs
    text_indices = offsets.searchsorted(run_starts, "right") - 1
    entries = np.empty(len(anchors), ENTRY_DTYPE)
    entries["suffix"] = (
        sliding_window_view(data, SUFFIX_BYTES)[anchors]
        .view(ENTRY_DTYPE["suffix"])
        .ravel()
    )
    entries["doc_id"], entries["text_hash"] = (
        doc_ids[text_indices],
        text_hashes[text_indices],
    )
    entries["position"], entries["lead"], entries["windows"] = (
        anchors - offsets[text_indices],
        anchors - run_starts,
        window_counts,
    )
    order = np.argsort(entries["suffix"], kind="stable")
    return entries[order], run_starts[order]


def sort_by_suffix(entries: np.ndarray) -> np.ndarray:
    """Sort entries by suffix, breaking ties by location so the result is independent of input order."""
    return np.sort(entries.view(f"S{ENTRY_DTYPE.itemsize}"), kind="stable").view(
        ENTRY_DTYPE
    )


def scan_adjacent_duplicates(array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array deduplicated by suffix, and all entries whose suffix is duplicated."""
    is_run_start = run_start_mask(array["suffix"])
    return array[is_run_start], array[duplicate_run_mask(is_run_start)]


def merge_scan(array: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries of ``array`` whose suffix is not in ``level``, and the matching entries from both."""
    if not len(level):
        return array, level
    candidates = level[
        np.minimum(level["suffix"].searchsorted(array["suffix"]), len(level) - 1)
    ]
    is_match = candidates["suffix"] == array["suffix"]
    return array[~is_match], np.concatenate((array[is_match], candidates[is_match]))


def merged(array: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Merge two sorted suffix arrays."""
    return np.insert(level, level["suffix"].searchsorted(array["suffix"]), array)

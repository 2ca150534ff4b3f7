"""Exact substring deduplication: remove every passage that occurs more than once in a corpus (Lee et al., 2022).

The suffix index provides the anchors with matching suffixes. This module extends each match to its surrounding
windows: the contexts of all anchors sharing a suffix are shuffled to one task, which compares their windows by
64-bit hash. Skewed suffixes are salted across several tasks, and the distinct windows from each task are then
repartitioned by hash and compared in a second stage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
)

from fareloom.llm import arrays
from fareloom.llm.runtime import (
    Batches,
    bucket_count,
    hash_bucket,
    lookup,
    map_batches,
    map_groups,
    store,
    total,
)
from fareloom.llm.suffix_arrays import eight_byte_words
from fareloom.llm.suffix_index import SuffixIndex, add_text_keys
from fareloom.sources.storage import new_scratch_path

_KEY_COLUMNS = ["key_id", "text_hash"]
_TEXT_BYTES_PER_SHARD = 32 * 2**20
_CONTEXT_BYTES_PER_TASK = 2 * 2**20
_WINDOWS_PER_TASK = 2**20
_HASH_BATCH_SIZE = 2**16

_WINDOW_COLUMNS = {
    "digest": np.uint64,
    "seed": np.int64,
    "key_id": np.int64,
    "text_hash": np.int32,
    "start": np.int32,
}
_RUN_DTYPE = np.dtype(
    [("key_id", "<i8"), ("text_hash", "<i4"), ("start", "<i4"), ("windows", "<i4")]
)

Windows = dict[str, np.ndarray]


def remove_repeats(
    docs: DataFrame, min_length: int = 400, batches: int = 4
) -> DataFrame:
    """Index ``docs`` (doc_id, text) in the given number of batches, then apply ``remove_indexed_repeats``."""
    spark = docs.sparkSession
    num_shards = bucket_count(
        spark, total(docs, octet_length("text")), _TEXT_BYTES_PER_SHARD
    )
    index = SuffixIndex(
        spark, new_scratch_path(spark, "suffix-index"), min_length, num_shards
    )
    index.add(docs, batches)
    return remove_indexed_repeats(docs, index)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, anchors_per_part: int = 1024
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of at least the index's ``min_length``.

    ``docs`` must be all the rows that were added to the index. Returns one row per input row with doc_id, n_bytes,
    spans (the maximal removed ranges, as start and exclusive end) and kept (the remaining bytes). Texts are
    UTF-8, and a span boundary may split a character. All occurrences are removed, including the first; they may
    overlap or be in the same text.

    Null texts are treated as empty, and long texts are never truncated. Duplicate rows count as repeats of each
    other. Rows with a null id are processed normally. Other columns are ignored. Empty input returns no rows.
    """
    length = index.state.min_length
    texts = add_text_keys(docs)
    matches = store(index.matches(), "suffix-matches")
    extended_runs = _find_repeated_windows(
        texts, matches.filter(~col("is_repeat")), length, anchors_per_part
    )
    runs = extended_runs.unionByName(
        matches.filter("is_repeat").select(extended_runs.columns)
    )
    end = col("start") + col("windows") + length - 1
    ranges = sort_array(collect_set(struct("start", end.alias("end"))))
    spans_type = "array<struct<start: int, end: int>>"
    spans = map_batches(
        runs.groupBy(_KEY_COLUMNS).agg(ranges.alias("spans")),
        _merge_ranges,
        f"key_id long, text_hash int, spans {spans_type}",
    )
    texts_with_spans = texts.join(
        lookup(spans, "repeated-spans"), _KEY_COLUMNS, "left"
    ).select("doc_id", "text", "spans")
    return map_batches(
        texts_with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, spans {spans_type}, kept binary",
    )


def _find_repeated_windows(
    texts: DataFrame, anchors: DataFrame, length: int, anchors_per_part: int
) -> DataFrame:
    """Return runs of repeated windows around matching anchors as (key_id, text_hash, start, windows)."""
    spark = texts.sparkSession
    skewed_suffixes = lookup(
        anchors.groupBy("seed")
        .agg(
            ceil(count("*") / anchors_per_part).alias("parts"),
            F.sum("windows").alias("all_windows"),
        )
        .filter(col("parts") > 1),
        "crowded-suffixes",
    )
    first_stage_tasks = bucket_count(
        spark, total(anchors, col("windows") + length), _CONTEXT_BYTES_PER_TASK
    )
    second_stage_tasks = bucket_count(
        spark, total(skewed_suffixes, col("all_windows")), _WINDOWS_PER_TASK
    )

    salt = hash_bucket(coalesce("parts", lit(1)), *_KEY_COLUMNS, "start")
    task = hash_bucket(first_stage_tasks, "seed", salt).alias("task")
    is_split = col("parts").isNotNull().alias("is_split")
    anchors_by_text = (
        anchors.join(skewed_suffixes, "seed", "left")
        .groupBy(_KEY_COLUMNS)
        .agg(
            collect_list(
                struct("seed", "start", "windows", "lead", task, is_split)
            ).alias("anchors")
        )
    )
    anchors_with_context = transform(
        "anchors",
        lambda anchor: anchor.withField(
            "context", substring("text", anchor.start + 1, anchor.windows + length - 1)
        ),
    )
    contexts = (
        texts.join(
            lookup(anchors.select(_KEY_COLUMNS).distinct(), "matched-texts"),
            _KEY_COLUMNS,
            "left_semi",
        )
        .join(anchors_by_text, _KEY_COLUMNS)
        .select(*_KEY_COLUMNS, inline(anchors_with_context))
    )
    schema = ", ".join(
        ["task long", *(f"{name} binary" for name in [*_WINDOW_COLUMNS, "runs"])]
    )
    partial_results = map_groups(
        contexts,
        "task",
        _compare_contexts,
        schema,
        length=length,
        next_tasks=second_stage_tasks,
    )
    return map_groups(
        partial_results,
        "task",
        _compare_parts,
        "key_id long, text_hash int, start int, windows int",
    )


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    chunks = (
        data[start : start + _HASH_BATCH_SIZE + length - 1]
        for start in range(0, len(data), _HASH_BATCH_SIZE)
    )
    hashes = [
        arrays.reduce_windows(
            eight_byte_words(chunk), length, arrays.chain_hashes, covered=8
        )
        for chunk in chunks
    ]
    return np.concatenate(hashes)


def _duplicate_window_mask(windows: Windows) -> np.ndarray:
    order = np.argsort(windows["digest"])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = arrays.duplicate_run_mask(
        arrays.run_start_mask(windows["digest"][order], windows["seed"][order])
    )
    return is_duplicate


def _merge_consecutive_windows(windows: Windows, mask: np.ndarray) -> np.ndarray:
    """Merge the windows selected by ``mask`` into one record per run of consecutive windows in a text."""
    ids, hashes, starts = (windows[name][mask] for name in (*_KEY_COLUMNS, "start"))
    order = np.lexsort((starts, hashes, ids))
    ids = ids[order]
    hashes = hashes[order]
    starts = starts[order]
    run_starts = np.flatnonzero(
        arrays.run_start_mask(ids, hashes, starts - np.arange(len(starts)))
    )
    return np.rec.fromarrays(
        [
            ids[run_starts],
            hashes[run_starts],
            starts[run_starts],
            np.diff(run_starts, append=len(ids)),
        ],
        _RUN_DTYPE,
    )


def _compare_contexts(contexts: pa.Table, length: int, next_tasks: int) -> pa.Table:
    """Return this task's duplicate runs and the distinct windows of salted suffixes, keyed by second-stage task."""
    data, offsets = arrays.flatten_bytes(contexts["context"])
    counts = contexts["windows"].to_numpy()
    window_offsets = arrays.concat_ranges(
        np.zeros(len(counts), np.int64), counts
    ).astype(np.int32)
    windows = {
        name: np.repeat(contexts[name].to_numpy(), counts)
        for name in ("seed", *_KEY_COLUMNS, "start")
    }
    windows["start"] += window_offsets
    windows["digest"] = _window_hashes(data, length)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    is_duplicate = _duplicate_window_mask(windows)

    # Forward one window per distinct hash, since its only duplicate may have a different salt.
    forward_indices = np.flatnonzero(np.repeat(contexts["is_split"].to_numpy(), counts))
    forward_indices = np.sort(
        forward_indices[
            np.unique(windows["digest"][forward_indices], return_index=True)[1]
        ]
    )
    forwarded = {name: windows[name][forward_indices] for name in _WINDOW_COLUMNS}
    duplicate_runs = _merge_consecutive_windows(windows, is_duplicate)
    run_task_ids = np.full(
        len(duplicate_runs), next_tasks + contexts["task"][0].as_py()
    )
    outputs = arrays.pack_by_bucket(
        "task", forwarded["digest"] % next_tasks, **forwarded
    ), arrays.pack_by_bucket("task", run_task_ids, runs=duplicate_runs)
    return pa.concat_tables(map(pa.table, outputs), promote_options="default")


def _compare_parts(dealt: pa.Table) -> pa.Table:
    windows = {
        name: arrays.unpack_binary(dealt[name], dtype)
        for name, dtype in _WINDOW_COLUMNS.items()
    }
    runs = np.concatenate(
        (
            arrays.unpack_binary(dealt["runs"], _RUN_DTYPE),
            _merge_consecutive_windows(windows, _duplicate_window_mask(windows)),
        )
    )
    return pa.table(
        {name: np.ascontiguousarray(runs[name]) for name in _RUN_DTYPE.names}
    )


def _merge_ranges(batches: Batches) -> Batches:
    """Merge overlapping or adjacent ranges within each sorted list."""
    for batch in batches:
        ranges = batch["spans"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        starts, ends = (
            (row_indices << 32) + ranges.field(name).to_numpy()
            for name in ("start", "end")
        )
        running_max_end = np.maximum.accumulate(ends)
        group_starts = np.flatnonzero(starts > np.append(-1, running_max_end[:-1]))
        bounds = starts[group_starts], np.maximum.reduceat(ends, group_starts)
        spans = pa.StructArray.from_arrays(
            [bound.astype(np.int32) for bound in bounds], ["start", "end"]
        )
        offsets = row_indices[group_starts].searchsorted(np.arange(len(batch) + 1))
        yield batch.select(_KEY_COLUMNS).append_column(
            "spans", arrays.to_list_array(spans, offsets)
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.split_text_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        spans = batch["spans"].flatten()
        span_offsets = arrays.lengths_to_offsets(counts)
        starts = spans.field("start").to_numpy()
        ends = spans.field("end").to_numpy()
        boundaries = (
            np.stack((starts, ends)) + np.repeat(offsets[:-1], counts)
        ).T.ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        remaining_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": arrays.to_list_array(spans, span_offsets),
                "kept": arrays.to_binary_array(
                    remaining_bytes,
                    offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

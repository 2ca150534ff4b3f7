"""Incremental corpus index built from suffix arrays using the logarithmic method (Bentley and Saxe, 1980).

Each new batch gets a suffix array, which is merge-scanned against the existing levels for matches. Levels of
equal size are then merged, like a carry in binary addition. After ``n`` batches there is one level per set bit
of ``n``, and no entry has been rewritten more than ``log2(n)`` times.

All levels are hash-partitioned by suffix into the same shards, and a task processes one shard. Duplicate suffixes
are reported when first detected and then deduplicated to a single entry, so they do not cause shard skew.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from fareloom.llm import arrays, suffix_arrays
from fareloom.llm.runtime import Batches, lean_writes, map_batches, map_groups
from fareloom.llm.suffix_arrays import SUFFIX_BYTES, ENTRY_DTYPE
from fareloom.session import create_local_df
from fareloom.sources.storage import Folder

_BLOCK_SCHEMA = "shard long, entries binary, kind string"
_MATCH = "match"
_REPEAT = "repeat"
_LEVEL = "level"
_SLICE_BYTES = 16 * 2**20
_ENTRIES_PER_BLOCK = 2**13


def add_text_keys(docs: DataFrame) -> DataFrame:
    """Return doc_id, UTF-8 text and a composite key (key_id, text_hash) that handles null and duplicate ids."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("binary"), lit(b""))
    key_cols = coalesce(doc_id, xxhash64(text)).alias("key_id"), F.hash(text).alias(
        "text_hash"
    )
    return docs.select(doc_id, text.alias("text"), *key_cols)


@dataclass(frozen=True)
class IndexState:
    """Persisted index metadata.

    ``levels[i]`` names the table holding ``2**i`` batches, or is None. ``tables`` lists all tables with matches.
    """

    min_length: int
    shards: int
    levels: list[str | None] = field(default_factory=list)
    tables: list[str] = field(default_factory=list)


class SuffixIndex:
    """Folder-backed index for finding repeats of at least ``min_length`` bytes. Reopen it to append more documents.

    Size ``shards`` for the final corpus: about one shard per 32 MB of text.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int, shards: int
    ) -> None:
        if min_length < SUFFIX_BYTES:
            raise ValueError(f"repeats must be at least {SUFFIX_BYTES} bytes long")
        self._folder = Folder(spark, folder)
        state_files = self._folder.children("states")
        self.state = IndexState(min_length, shards)
        if state_files:
            self.state = IndexState(
                **json.loads(self._folder.read_text(f"states/{state_files[-1]}"))
            )
        if (self.state.min_length, self.state.shards) != (min_length, shards):
            raise ValueError(f"{folder} was begun with other settings")

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Index ``docs`` (doc_id, text) in the given number of batches, reading the input once.

        The update is atomic: an interrupted call adds nothing to the index.
        """
        state = self.state
        texts = add_text_keys(docs).drop("doc_id")
        runs_table = self._write(
            map_batches(
                texts,
                _build_sorted_runs,
                _BLOCK_SCHEMA,
                state=state,
                batch_count=batches,
            )
        )
        state = replace(state, tables=[*state.tables, runs_table])
        for batch_id in range(batches):
            state = self._insert(self._read([runs_table], f"batch{batch_id}"), state)
        self._folder.publish_text(
            f"states/{len(state.tables):09d}.json", json.dumps(asdict(state))
        )
        self.state = state

    def matches(self) -> DataFrame:
        """Return the distinct anchors whose suffix also occurs elsewhere.

        Columns are key_id, text_hash, seed (the suffix hash), start and windows (the windows the anchor covers), lead
        (the anchor's offset from start) and is_repeat (whether all of those windows are already known duplicates).
        """
        schema = "key_id long, text_hash int, seed long, start int, windows int, lead int, is_repeat boolean"
        matches_df = map_batches(
            self._read(self.state.tables, _MATCH, _REPEAT), _unpack_matches, schema
        )
        return matches_df.groupBy(matches_df.columns[:-1]).agg(
            F.max("is_repeat").alias("is_repeat")
        )

    def _insert(self, batch: DataFrame, state: IndexState) -> IndexState:
        levels = [*state.levels, None]
        free_rank = levels.index(None)
        tables = {-1: batch} | {
            rank: self._read([name], _LEVEL) for rank, name in enumerate(levels) if name
        }
        blocks = reduce(
            DataFrame.union,
            (table.withColumn("rank", lit(rank)) for rank, table in tables.items()),
        )
        name = self._write(
            map_groups(
                blocks,
                "shard",
                _scan_and_merge,
                _BLOCK_SCHEMA,
                ranks=len(levels),
                free=free_rank,
            )
        )
        return replace(
            state,
            levels=[*[None] * free_rank, name, *state.levels[free_rank + 1 :]],
            tables=[*state.tables, name],
        )

    def _write(self, blocks: DataFrame) -> str:
        name = f"tables/{uuid.uuid4().hex}"
        with lean_writes(self._folder.spark):
            blocks.write.partitionBy("kind").parquet(
                self._folder.path(name), compression="zstd"
            )
        return name

    def _read(self, tables: list[str], *kinds: str) -> DataFrame:
        reader = self._folder.spark.read.schema(_BLOCK_SCHEMA)
        dfs = [
            reader.parquet(self._folder.path(name)).filter(col("kind").isin(*kinds))
            for name in tables
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self._folder.spark, [], _BLOCK_SCHEMA)
        )


def _pack_entry_blocks(
    kind: str, entries: np.ndarray, shards: np.ndarray | int = 0
) -> Iterator[pa.RecordBatch]:
    """Pack entries into binary blocks by shard. Always yield at least one batch so the schema is known."""
    shards = np.broadcast_to(shards, len(entries))
    order = np.argsort(shards, kind="stable")
    for start in range(0, max(len(entries), 1), _ENTRIES_PER_BLOCK):
        indices = order[start : start + _ENTRIES_PER_BLOCK]
        columns = arrays.pack_by_bucket(
            "shard", shards[indices], entries=entries[indices]
        )
        yield pa.record_batch(
            {**columns, "kind": pa.repeat(kind, len(columns["shard"]))}
        )


def _build_sorted_runs(
    batches: Batches, state: IndexState, batch_count: int
) -> Batches:
    """Sort each text slice's anchors, emit its local repeats, and partition distinct suffixes by batch and shard."""
    for texts in arrays.split_text_batches(batches, _SLICE_BYTES):
        data, offsets = arrays.flatten_bytes(texts["text"])
        keys = texts["key_id"].to_numpy(), texts["text_hash"].to_numpy()
        for entries, starts in suffix_arrays.iter_sorted_anchors(
            data, offsets, *keys, state.min_length
        ):
            first_indices = _find_first_occurrences(
                entries, data, starts, state.min_length
            )
            yield from _pack_entry_blocks(
                _REPEAT,
                _merge_adjacent_repeats(
                    entries[np.bincount(first_indices)[first_indices] > 1]
                ),
            )

            distinct, matches = suffix_arrays.scan_adjacent_duplicates(
                entries[first_indices == np.arange(len(entries))]
            )
            yield from _pack_entry_blocks(_MATCH, matches)
            for batch_id in range(batch_count):
                run = distinct[distinct["text_hash"] % batch_count == batch_id]
                yield from _pack_entry_blocks(
                    f"batch{batch_id}",
                    run,
                    suffix_arrays.suffix_hashes(run) % state.shards,
                )


def _find_first_occurrences(
    entries: np.ndarray, data: np.ndarray, starts: np.ndarray, window_length: int
) -> np.ndarray:
    """For each entry, return the index of the first entry with byte-identical windows, which may be its own."""
    first_indices = np.arange(len(entries))
    candidates = np.flatnonzero(
        arrays.duplicate_run_mask(arrays.run_start_mask(entries["suffix"]))
    )
    ends = starts + entries["windows"] + window_length - 1
    seen: dict[bytes, int] = {}
    for index, start, end in zip(
        candidates.tolist(),
        starts[candidates].tolist(),
        ends[candidates].tolist(),
        strict=True,
    ):
        first_indices[index] = seen.setdefault(data[start:end].tobytes(), index)
    return first_indices


def _merge_adjacent_repeats(repeats: np.ndarray) -> np.ndarray:
    """Merge fully duplicated entries whose windows are contiguous. Suffixes are no longer needed and are zeroed."""
    repeats = repeats[
        np.lexsort(
            (
                repeats["position"] - repeats["lead"],
                repeats["text_hash"],
                repeats["doc_id"],
            )
        )
    ]
    starts = repeats["position"] - repeats["lead"]
    cumulative_gaps = starts - arrays.lengths_to_offsets(repeats["windows"])[:-1]
    is_run_start = arrays.run_start_mask(
        repeats["doc_id"], repeats["text_hash"], cumulative_gaps
    )
    merged = np.zeros(is_run_start.sum(), ENTRY_DTYPE)
    merged["doc_id"], merged["text_hash"] = (
        repeats["doc_id"][is_run_start],
        repeats["text_hash"][is_run_start],
    )
    merged["position"], merged["windows"] = starts[is_run_start], np.add.reduceat(
        repeats["windows"], np.flatnonzero(is_run_start)
    )
    return merged


def _scan_and_merge(shard: pa.Table, ranks: int, free: int) -> pa.Table:
    """Scan one shard of a new batch against every level, then merge it with the levels below the first free rank."""

    def unpack_entries(rank: int) -> np.ndarray:
        return arrays.unpack_binary(
            shard["entries"].filter(shard["rank"].to_numpy() == rank).sort(),
            ENTRY_DTYPE,
        )

    entries, batch_matches = suffix_arrays.scan_adjacent_duplicates(
        suffix_arrays.sort_by_suffix(unpack_entries(-1))
    )
    levels = [unpack_entries(rank) for rank in range(ranks)]
    matches = [batch_matches]
    for level in levels:
        entries, level_matches = suffix_arrays.merge_scan(entries, level)
        matches.append(level_matches)
    entries = reduce(suffix_arrays.merged, levels[:free], entries)
    shard_id = shard["shard"][0].as_py()
    return pa.Table.from_batches(
        [
            *_pack_entry_blocks(_LEVEL, entries, shard_id),
            *_pack_entry_blocks(_MATCH, np.concatenate(matches)),
        ]
    )


def _unpack_matches(batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["entries"])
        entries = data.view(ENTRY_DTYPE)
        is_repeat = batch["kind"].to_numpy(zero_copy_only=False) == _REPEAT
        columns = {
            "key_id": entries["doc_id"],
            "text_hash": entries["text_hash"],
            "seed": suffix_arrays.suffix_hashes(entries).view(np.int64),
            "start": entries["position"] - entries["lead"],
            "windows": entries["windows"],
            "lead": entries["lead"],
            "is_repeat": np.repeat(is_repeat, np.diff(offsets) // ENTRY_DTYPE.itemsize),
        }
        yield pa.record_batch(
            {name: np.ascontiguousarray(values) for name, values in columns.items()}
        )

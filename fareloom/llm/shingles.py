"""Build word shingle sets and compute each shingle's document frequency using range partitioning.

A shingle is a 64-bit hash of its words. Shingles are globally ordered by ascending hash, and a fragment is a
range partition of that order. Each task deduplicates its shingles before the shuffle, so frequent shingles do
not cause skew.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareloom.llm import arrays
from fareloom.llm.runtime import (
    Batches,
    bucket_count,
    hash_bucket,
    map_batches,
    map_groups,
    total,
)

SKETCH_WORDS = 16

_SHINGLES_PER_TASK = 2**20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    words = arrays.Words.of(data, offsets, arrays.is_not_space(data))
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a non-empty text shorter than the shingle width still produces one shingle.
    word_counts = np.diff(words.text_offsets)
    starts = arrays.lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = hashes[words.codes]
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = arrays.reduce_windows(padded, width, arrays.chain_hashes)[
        arrays.concat_ranges(starts[:-1], counts)
    ]
    return arrays.sort_and_deduplicate_lists(
        shingles.view(np.int64), arrays.lengths_to_offsets(counts)
    )


def summarize_sets(docs: DataFrame, width: int, leading_share: float) -> DataFrame:
    """Return each document's set size, 128-bit set digest and shingles in the lowest ``leading_share`` of hash space."""
    schema = "doc_id long, size long, digest binary, leading binary"
    return map_batches(
        docs, _summarize_batches, schema, width=width, leading_share=leading_share
    )


def count_unshared_shingles(summaries: DataFrame, leading_share: float) -> DataFrame:
    """Return doc_id and ``private``, the number of a document's leading shingles that occur in no other row."""
    num_postings = int(leading_share * total(summaries, col("size")))
    num_buckets = bucket_count(summaries.sparkSession, num_postings, _SHINGLES_PER_TASK)
    postings = map_batches(
        summaries.select("doc_id", "leading"),
        _partition_leading_shingles,
        "fragment long, shingles binary, owners binary, is_shared binary",
        fragments=num_buckets / leading_share,
    )
    partial_counts = map_groups(
        postings,
        "fragment",
        _count_unshared_in_fragment,
        "home long, owners binary, counts binary",
        homes=num_buckets,
    )
    return map_groups(
        partial_counts, "home", _sum_partial_counts, "doc_id long, private long"
    )


def rank_sets(
    docs: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Fraction,
    fragments: int,
) -> DataFrame:
    """Return the sets of ``candidates`` (doc_id, size, digest) with enough shared shingles to reach ``threshold``.

    The output has doc_id, size and private, plus three representations of the shared shingles: ``prefix``, the
    rarest shingles, which must overlap the prefix of any similar set; ``segments``, all shared shingles grouped
    by fragment; and ``sketch``, a parity bitmap.
    """
    num_buckets = bucket_count(
        docs.sparkSession,
        total(candidates, col("size") + SKETCH_WORDS),
        _SHINGLES_PER_TASK,
    )
    sets = map_batches(
        docs.join(candidates, "doc_id"),
        _build_selected_sets,
        "doc_id long, shingles binary",
        width=width,
    )
    sets = sets.withColumn("home", hash_bucket(num_buckets, "doc_id"))
    partial_counts = map_groups(
        sets,
        "home",
        _count_bucket_shingles,
        "fragment long, shingles binary, counts binary, home long",
        fragments=num_buckets,
    )
    frequencies = map_groups(
        partial_counts,
        "fragment",
        _sum_shingle_frequencies,
        "home long, fragment long, frequencies binary",
    )
    return (
        sets.groupBy("home")
        .cogroup(frequencies.groupBy("home"))
        .applyInArrow(
            lambda bucket_sets, bucket_frequencies: _rank_bucket_sets(
                bucket_sets, bucket_frequencies, threshold, fragments
            ),
            "doc_id long, size long, private long, prefix array<long>, segments array<array<long>>, sketch array<long>",
        )
    )


def _assign_fragments(shingles: np.ndarray, fragments: float) -> np.ndarray:
    return (((shingles >> 32) + 2**31) * (fragments / 2**32)).astype(np.int64)


def _hash_sets(sets: pa.Array) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets.to_pylist()), pa.binary())


def _summarize_batches(batches: Batches, width: int, leading_share: float) -> Batches:
    for batch in arrays.split_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        is_leading = _assign_fragments(shingles, 1 / leading_share) == 0
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": _hash_sets(arrays.to_binary_array(shingles, offsets)),
                "leading": arrays.to_binary_array(
                    *arrays.filter_lists(shingles, offsets, is_leading)
                ),
            }
        )


def _first_and_duplicate_masks(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting one occurrence of each shingle and all occurrences of duplicated shingles."""
    order = np.argsort(shingles)
    is_first, is_duplicate = np.empty((2, len(shingles)), bool)
    is_first[order] = is_run_start = arrays.run_start_mask(shingles[order])
    is_duplicate[order] = arrays.duplicate_run_mask(is_run_start)
    return is_first, is_duplicate


def _partition_leading_shingles(batches: Batches, fragments: float) -> Batches:
    for batch in batches:
        for row_slice in arrays.iter_row_slices(
            batch["leading"], 8 * _SHINGLES_PER_TASK
        ):
            data, offsets = arrays.flatten_bytes(batch["leading"][row_slice])
            shingles = data.view(np.int64)
            doc_ids = np.repeat(
                batch["doc_id"][row_slice].to_numpy(), np.diff(offsets) // 8
            )
            is_first, is_shared = _first_and_duplicate_masks(shingles)
            columns = {
                "shingles": shingles[is_first],
                "owners": doc_ids[is_first],
                "is_shared": is_shared[is_first],
            }
            yield pa.record_batch(
                arrays.pack_by_bucket(
                    "fragment",
                    _assign_fragments(shingles[is_first], fragments),
                    **columns
                )
            )


def _count_unshared_in_fragment(claims: pa.Table, homes: int) -> pa.Table:
    is_shared = _first_and_duplicate_masks(
        arrays.unpack_binary(claims["shingles"], np.int64)
    )[1]
    is_shared |= arrays.unpack_binary(claims["is_shared"], bool)
    doc_ids, counts = np.unique(
        arrays.unpack_binary(claims["owners"], np.uint64)[~is_shared],
        return_counts=True,
    )
    bucket_ids = arrays.chain_hashes(doc_ids, doc_ids) % homes
    return pa.table(
        arrays.pack_by_bucket(
            "home", bucket_ids, owners=doc_ids, counts=counts.astype(np.int32)
        )
    )


def _sum_partial_counts(partial: pa.Table) -> pa.Table:
    doc_ids, inverse_indices = np.unique(
        arrays.unpack_binary(partial["owners"], np.int64), return_inverse=True
    )
    counts = np.bincount(
        inverse_indices, arrays.unpack_binary(partial["counts"], np.int32)
    )
    return pa.table({"doc_id": doc_ids, "private": counts.astype(np.int64)})


def _build_selected_sets(batches: Batches, width: int) -> Batches:
    for batch in arrays.split_text_batches(batches):
        sets = arrays.to_binary_array(*shingle_sets(batch["text"], width))
        rows = pa.table({"doc_id": batch["doc_id"], "shingles": sets}).filter(
            pc.equal(_hash_sets(sets), batch["digest"])
        )
        yield from _deduplicate_by_id(rows).to_batches()


def _deduplicate_by_id(sets: pa.Table) -> pa.Table:
    return sets.take(np.unique(sets["doc_id"].to_numpy(), return_index=True)[1])


def _count_bucket_shingles(sets: pa.Table, fragments: int) -> pa.Table:
    shingles, counts = np.unique(
        arrays.unpack_binary(_deduplicate_by_id(sets)["shingles"], np.int64),
        return_counts=True,
    )
    columns = {"shingles": shingles, "counts": counts.astype(np.int32)}
    packed = arrays.pack_by_bucket(
        "fragment", _assign_fragments(shingles, fragments), **columns
    )
    return pa.table(
        {**packed, "home": pa.repeat(sets["home"][0], len(packed["fragment"]))}
    )


def _sum_shingle_frequencies(partial: pa.Table) -> pa.Table:
    """Return the global frequencies of each document bucket's shingles, preserving their input order."""
    counts, offsets = arrays.flatten_bytes(partial["counts"])
    inverse_indices = np.unique(
        arrays.unpack_binary(partial["shingles"], np.int64), return_inverse=True
    )[1]
    totals = np.bincount(inverse_indices, counts.view(np.int32)).astype(np.float32)
    frequencies = arrays.to_binary_array(totals[inverse_indices], offsets // 4)
    return pa.table(
        {
            "home": partial["home"],
            "fragment": partial["fragment"],
            "frequencies": frequencies,
        }
    )


def _rank_bucket_sets(
    sets: pa.Table, bucket_frequencies: pa.Table, threshold: Fraction, fragments: int
) -> pa.Table:
    sets = _deduplicate_by_id(sets)
    data, offsets = arrays.flatten_bytes(sets["shingles"])
    shingles = data.view(np.int64)
    sizes = np.diff(offsets) // 8
    frequencies = arrays.unpack_binary(
        bucket_frequencies.sort_by("fragment")["frequencies"], np.float32
    )
    frequencies = frequencies[np.unique(shingles, return_inverse=True)[1]]

    shared, offsets = arrays.filter_lists(shingles, offsets // 8, frequencies > 1)
    counts = np.diff(offsets)
    set_indices = np.repeat(np.arange(len(sets)), counts)
    sorted_by_frequency = shared[
        np.lexsort((frequencies[frequencies > 1], set_indices))
    ]
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = np.maximum(counts - min_overlap + 1, 0)
    prefixes = sorted_by_frequency[arrays.concat_ranges(offsets[:-1], prefix_sizes)]

    segment_sizes = np.bincount(
        set_indices * fragments + _assign_fragments(shared, fragments),
        minlength=len(sets) * fragments,
    )
    sketches = np.zeros(len(sets) * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(
        sketches,
        set_indices * SKETCH_WORDS + (shared >> 6) % SKETCH_WORDS,
        1 << (shared & 63),
    )
    row_offsets = np.arange(len(sets) + 1)
    ranked = {
        "doc_id": sets["doc_id"],
        "size": sizes,
        "private": sizes - counts,
        "prefix": arrays.to_list_array(
            prefixes, arrays.lengths_to_offsets(prefix_sizes)
        ),
        "segments": arrays.to_list_array(
            arrays.to_list_array(shared, arrays.lengths_to_offsets(segment_sizes)),
            row_offsets * fragments,
        ),
        "sketch": arrays.to_list_array(sketches, row_offsets * SKETCH_WORDS),
    }
    return pa.table(ranked).filter(prefix_sizes > 0)

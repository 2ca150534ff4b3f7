import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareloom.llm import queries, tokenizing
from fareloom.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from fareloom.llm.packing import assemble_sequences, tokenize_and_split, pack
from tests.llm.support import create_corpus_df, generate_random_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 42ΟΔΟΣ İ é ́x y z\x1c!",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "😀\0",
    "x" * 9000,
]


def load_tokenizer(name: str = tokenizing.DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(rows: list[tuple], max_length: int) -> list[tuple]:
    encodings = load_tokenizer().encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    pieces = []
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        chunks = np.split(token_ids, range(max_length, len(token_ids), max_length))
        pieces += [
            (doc_id, i, i * max_length, len(chunk), chunk.tobytes())
            for i, chunk in enumerate(chunks)
        ]
    return pieces


def validate_and_count_sequences(rows: list, max_length: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= max_length
        )
    return len(sequences)


def find_min_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    candidates = [
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        find_min_bin_count(sizes[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=9))
def test_bin_completion_is_optimal_on_small_problems(sizes):
    bins = complete_bins(sizes, 30, max_fillings=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 30 for items in bins
    )
    assert (
        bin_count_lower_bound(sizes, 30) <= len(bins) == find_min_bin_count(sizes, 30)
    )


def test_bin_completion_beats_best_fit_and_falls_back_when_budget_is_exhausted():
    sizes = [51, 27, 26, 23, 23] * 60
    assert (
        len(complete_bins(sizes, 100, max_fillings=4096))
        == 90
        < len(best_fit_decreasing(sizes, 100))
    )
    assert complete_bins(sizes, 100, max_fillings=3) == best_fit_decreasing(sizes, 100)


def test_full_length_pieces_do_not_consume_search_budget():
    sizes = [100] * 5000 + [51, 27, 26, 23, 23] * 60
    bins = complete_bins(sizes, 100, max_fillings=4096)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert len(bins) == 5090


@pytest.mark.parametrize(
    ("length", "fewest"), [("20", 120), ("11 + id % 20", 121), ("600", 6000)]
)
def test_underfilled_sequences_are_repacked_across_pools(spark, length, fewest):
    pieces_df = spark.range(6000).selectExpr("id", f"{length} AS length")
    actual = pack(pieces_df, max_length=1019, pool_size=300).collect()
    assert sorted(row[:2] for row in actual) == sorted(pieces_df.collect())
    assert validate_and_count_sequences(actual, 1019) == fewest


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_despite_cache_eviction(name):
    tokenizer = load_tokenizer(name)
    encoder = tokenizing.Encoder(
        tokenizer.to_str(), special_as_text=False, working_bytes=4000
    )
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        [generate_random_text(1, 5000), generate_random_text(1, 300)],
        [generate_random_text(1, 400), *EDGE_CASE_TEXTS],
    ):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_packing_preserves_all_tokens_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(1, 3000),
                *(generate_random_text(seed, seed % 25) for seed in range(300)),
            ]
        )
    ]
    rows += [(None, "no id"), *[(7777, "again and again")] * 200]
    pieces_df = tokenize_and_split(
        create_corpus_df(spark, rows), end_id=1, max_length=128
    )
    packed_df = pack(
        pieces_df.selectExpr("*", "'old' AS offset", "'kept' AS pool"),
        max_length=128,
        pool_size=150,
    ).cache()
    actual = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == Counter(
        reference_pieces(rows, 128)
    )
    assert {row.pool for row in actual} == {"kept"}
    assert (
        validate_and_count_sequences(actual, 128)
        <= math.ceil(sum(row.length for row in actual) / 128) + 5
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_pack_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        pack(tokenize_and_split(create_corpus_df(spark, []), end_id=1)).collect() == []
    )
    with pytest.raises(Exception, match="needs a length"):
        pack(create_corpus_df(spark, [(5000,)], "length long")).collect()


def test_packed_documents_query_uses_minimum_sequence_count(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    pieces = reference_pieces(list(zip(*table.to_pydict().values())), 4096)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    actual = queries.packed_documents(spark, small_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert validate_and_count_sequences(actual, 4096) == math.ceil(
        sum(row.length for row in actual) / 4096
    )

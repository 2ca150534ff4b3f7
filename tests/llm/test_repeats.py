import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fareloom.llm import queries, runtime
from fareloom.llm.repeats import remove_repeats, remove_indexed_repeats
from fareloom.llm.suffix_index import SuffixIndex
from tests.llm.support import create_corpus_df, generate_random_text
from tests.support import stopping_at


def reference_repeats(rows: list[tuple], min_length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[hash(text[start : start + min_length])] > 1:
                repeat_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(
                byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
            ),
        ] += 1
    return results


def as_counter(result_df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    )


def generate_overlapping_texts(seed: int, num_texts: int, min_length: int) -> list[str]:
    """Generate texts containing overlapping substrings of one passage, some just below the minimum repeat length."""
    rng = random.Random(seed)
    passage = generate_random_text(seed, min_length)
    texts = []
    for i in range(num_texts):
        start = rng.randrange(len(passage) // 2)
        substring = passage[
            start : start + rng.randint(min_length * 3 // 4, min_length * 5 // 4)
        ]
        texts.append(
            generate_random_text(1000 + i, rng.randint(0, 30))
            + substring
            + generate_random_text(-i, rng.randint(0, 30))
        )
    return texts


def test_remove_repeats_handles_edge_cases_and_min_length_boundary(spark):
    at_threshold, below_threshold = (
        generate_random_text(seed, 200).encode("ascii", "ignore").decode()[:size]
        for seed, size in ((1, 400), (2, 399))
    )
    texts = [
        None,
        "",
        "tiny",
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        at_threshold[:200],
        at_threshold[200:],
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "\0" * 450,
        "xyz" * 300_000,
        generate_random_text(4, 150) + "|" + generate_random_text(4, 150),
        "é" * 300,
    ]
    texts += [
        generate_random_text(5, 40_000),
        generate_random_text(5, 40_000)[60_000:70_000],
        *generate_overlapping_texts(6, 40, 400),
    ]
    rows = [
        *enumerate(texts),
        (900, generate_random_text(7, 90)),
        (900, generate_random_text(7, 90)),
        (900, generate_random_text(8, 90)),
    ]
    rows += [
        (None, generate_random_text(9, 90)),
        (None, generate_random_text(9, 120)),
        (None, generate_random_text(10, 90)),
    ]
    assert as_counter(
        remove_repeats(create_corpus_df(spark, rows))
    ) == reference_repeats(rows, 400)


def test_index_merges_levels_like_binary_counter_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    rows = list(enumerate(generate_overlapping_texts(11, 250, 64)))
    level_occupancy = []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), min_length=64, shards=3)
        if batch == 3:
            with stopping_at(SuffixIndex, "_insert", lambda *args: True):
                index.add(create_corpus_df(spark, rows[batch::5]))
        index.add(create_corpus_df(spark, rows[batch::5]))
        level_occupancy.append(
            "".join("1" if level else "0" for level in reversed(index.state.levels))
        )
    assert level_occupancy == ["1", "10", "11", "100", "101"]

    expected = reference_repeats(rows, 64)
    for anchors_per_part in (2, 1024):
        assert (
            as_counter(
                remove_indexed_repeats(
                    create_corpus_df(spark, rows), index, anchors_per_part
                )
            )
            == expected
        )
    with pytest.raises(ValueError, match="other settings"):
        SuffixIndex(spark, str(tmp_path), min_length=400, shards=3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_corpus_df(spark, []), batches=2).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_repeats(
            list(zip(*table.to_pydict().values())), 400
        )
    ]
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == sorted(
        expected
    )

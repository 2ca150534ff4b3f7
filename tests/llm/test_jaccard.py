import random
from fractions import Fraction
from itertools import combinations

import pytest

from fareloom.llm import components, jaccard, runtime
from fareloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from fareloom.session import create_local_df
from tests.llm.support import (
    create_corpus_df,
    generate_random_words,
    generate_random_text,
)
from tests.support import settings


def get_shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(
    shingles: dict[int, frozenset], threshold: Fraction
) -> dict[tuple[int, int], int]:
    return {
        (left, right): len(shingles[left] & shingles[right])
        for left, right in combinations(sorted(shingles), 2)
        if shingles[left]
        and len(shingles[left] & shingles[right])
        >= threshold * len(shingles[left] | shingles[right])
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randint(0, 2)] = rng.choices(
            ["x", "y", "z"], k=rng.randint(0, 2)
        )
    return words


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Build near-threshold clusters with and without their base text, a long overlap chain, boilerplate and edge cases."""
    rng = random.Random(1)
    corpus = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É",
        "é",
        "a b c d",
        "a  b\tc\x0bd",
        "a b c d e",
        "a b c d",
    ]
    for num_words, num_copies in ((30, 40), (70, 150), (300, 30)):
        base_words = generate_random_words(rng, num_words)
        corpus += [
            " ".join(
                apply_random_edits(
                    rng, base_words, rng.randint(num_words == 70, 1 + num_words // 30)
                )
            )
            for _ in range(num_copies)
        ]
    chain_words = generate_random_words(rng, 400)
    corpus += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 5)]
    corpus += [
        f"{generate_random_text(0, 25)} {generate_random_text(seed, seed % 9)}"
        for seed in range(1, 60)
    ]
    corpus += [
        generate_random_text(99, 60_000),
        generate_random_text(99, 55_000),
        generate_random_text(99, 40_000),
        "again " * 5000,
        "again " * 6,
    ]
    return dict(zip(rng.sample(range(-500, 2**62), len(corpus)), corpus, strict=True))


@pytest.mark.parametrize(
    ("threshold", "width", "spread"), [(0.8, 5, False), (0.55, 3, True)]
)
def test_edges_and_components_match_brute_force(
    spark, monkeypatch, texts, threshold, width, spread
):
    shingles = {doc_id: get_shingle_set(text, width) for doc_id, text in texts.items()}
    similar_pairs = find_similar_pairs(shingles, Fraction(str(threshold)))
    class_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingles
                if shingles[other_id] == shingles[doc_id]
            )
            if shingles[doc_id]
            else doc_id
        )
        for doc_id in shingles
    }
    if spread:
        monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(jaccard, "_SETS_PER_CELL", 8)
        monkeypatch.setattr(components, "EDGES_PER_TASK", 300)

    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": str(not spread)}
    ):
        join = JaccardJoin.of(create_corpus_df(spark, texts.items()), threshold, width)
        component_rows = join.components().collect()
        edge_rows = join.links().collect()
        membership_rows = join.membership().collect()

    roots = find_connected_components(shingles, similar_pairs)
    assert sorted(component_rows) == sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles
    )
    assert {row.doc_id: row.class_id for row in membership_rows} == class_ids
    expected_class_edges = [
        (*pair, overlap)
        for pair, overlap in similar_pairs.items()
        if set(pair) <= set(class_ids.values())
    ]
    assert sorted(row[:3] for row in edge_rows) == sorted(expected_class_edges)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    words = generate_random_text(3, 14).split()
    rows = [(5, " ".join(words)), (7, " ".join(words[:12])), (8, " ".join(words[3:]))]
    rows += [
        (1, "twice"),
        (1, "twice"),
        (2, "twice"),
        (3, None),
        (4, None),
        (None, "twice"),
        (9, "this"),
        (9, "that"),
    ]
    docs_df = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        3,
        4,
        5,
        8,
        9,
    ]
    assert deduplicated_df.filter("doc_id = 9").first().text == "that"


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(2)
    base_words = generate_random_words(rng, 200)
    docs_df = create_corpus_df(
        spark,
        enumerate(
            [
                " ".join(apply_random_edits(rng, base_words, min(i, 2)))
                for i in range(1500)
            ]
        ),
    )
    candidate_pair_dfs = []
    original_links_among = JaccardJoin._links_among
    monkeypatch.setattr(
        JaccardJoin,
        "_links_among",
        lambda *args: candidate_pair_dfs.append(args[1]) or original_links_among(*args),
    )
    assert {
        row.component_id for row in JaccardJoin.of(docs_df).components().collect()
    } == {0}
    assert sum(pairs_df.count() for pairs_df in candidate_pair_dfs) < 10 * 1500


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(create_corpus_df(spark, [])).components().collect() == []


def test_connected_components_handles_long_paths_and_large_stars_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    rng = random.Random(3)
    path = rng.sample(range(600), 600)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
        (7001, 7002),
    ]
    edges_df = create_local_df(spark, edges, "a long, b long").repartition(7)
    actual = components.connected_components(edges_df, len(edges)).collect()
    expected = [
        *((node, 0) for node in range(1, 600)),
        *((node, 1000) for node in range(1001, 1400)),
    ]
    assert sorted(actual) == [*expected, (7002, 7001), (9999, 1000)]

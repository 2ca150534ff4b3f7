import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from fareloom.llm import search
from fareloom.llm.search import VerticalBlock, quantize, top_k
from tests.llm.support import create_corpus_df


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id in sorted({query_id for query_id, _ in queries}):
        best_scores = {}
        for query in (vector for row_id, vector in queries if row_id == query_id):
            for vec_id, vector in candidates:
                best_scores[vec_id] = max(
                    best_scores.get(vec_id, -math.inf),
                    sum(a * b for a, b in zip(query, vector)),
                )
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in best_scores.items()
            if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return rows


@pytest.mark.parametrize(("kind", "unit"), [("long", 1), ("double", 0.25)])
def test_top_k_is_exact_across_tiles_with_ties_duplicates_and_ragged_vectors(
    spark, kind, unit
):
    rng = np.random.default_rng(1)
    vectors = [
        (rng.integers(-2, 3, rng.choice([0, 7, 20, 20, 20])) * unit).tolist()
        for _ in range(300)
    ]
    rows = [
        *enumerate(vectors + [[2 * unit] * 20] * 150),
        *[(5, [3 * unit] * 20)] * 9,
        (10, vectors[11]),
    ]
    embeddings_df = create_corpus_df(
        spark, rows, f"vec_id long, embedding array<{kind}>"
    )
    tile_options = {
        "queries_per_tile": 20,
        "candidates_per_tile": 100,
        "dimensions_per_step": 6,
    }
    result_df = top_k(
        embeddings_df.filter("vec_id % 10 = 0"), embeddings_df, 5, **tile_options
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        [row for row in rows if row[0] % 10 == 0], rows, 5
    )


def test_top_k_is_exact_with_small_blocks_and_many_tied_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "VALUES_PER_BLOCK", 20_000)
    vectors = np.random.default_rng(4).integers(-3, 4, (300, 200))
    vectors[::3] = 3
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = create_corpus_df(spark, rows, "vec_id long, embedding array<long>")
    assert sorted(
        top_k(embeddings_df.filter("vec_id < 20"), embeddings_df, 5).collect()
    ) == brute_force_top_k(rows[:20], rows, 5)


def test_top_k_skips_invalid_rows_and_handles_fewer_than_k_candidates(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0, 1.0])]
    rows += [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = create_corpus_df(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df = embeddings_df.withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    assert sorted(top_k(embeddings_df, embeddings_df, 5).collect()) == [
        (1, 1, 2, 127 * 256),
        (2, 1, 1, 127 * 256),
    ]
    assert (
        top_k(embeddings_df.limit(0), embeddings_df, 5).collect()
        == top_k(embeddings_df, embeddings_df.limit(0), 5).collect()
        == []
    )


def test_score_bounds_prune_most_candidates_after_first_step():
    vectors = (
        np.random.default_rng(2).normal(size=(4000, 64)) * 0.8 ** np.arange(64)[::-1]
    )
    block = VerticalBlock(np.arange(4000), vectors, step=16, k=5)
    block.steps, block.remaining_norms = block.steps[:1], block.remaining_norms[:1]
    _, candidate_indices = block.survivors(vectors[:1], np.ones((1, 4000), bool))
    assert (
        set(np.argsort(vectors @ vectors[0])[-5:]) <= set(candidate_indices)
        and len(candidate_indices) < 40
    )


@pytest.mark.parametrize("decay", [1, 0.95, 0.8])
def test_compaction_preserves_top_k_candidates(decay):
    vectors = np.floor(
        256 * np.random.default_rng(3).normal(size=(3000, 64)) * decay ** np.arange(64)
    ).astype(int)
    block = VerticalBlock(np.arange(3000), vectors, step=8, k=5)
    candidate_pairs = set(
        zip(*block.survivors(vectors[:16], np.ones((16, 3000), bool)))
    )
    top_indices = np.argsort(vectors[:16] @ vectors.T)[:, -5:]
    assert {
        (query, candidate) for query in range(16) for candidate in top_indices[query]
    } <= candidate_pairs
    assert len(candidate_pairs) < 16 * 20


def test_int64_score_overflow_raises():
    vectors = np.full((3, 2), 2**40)
    with pytest.raises(OverflowError):
        VerticalBlock(np.arange(3), vectors, step=1, k=1).survivors(
            vectors, np.ones((3, 3), bool)
        )

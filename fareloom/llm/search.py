"""Exact top-k search by inner product, with branch and bound over a columnar layout (de Vries et al., 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks is a tile searched by one task. The
task stores the candidates in columnar form and accumulates scores a few dimensions at a time. The contribution
of the remaining dimensions is bounded by the product of the two remaining norms, so candidates that cannot
reach a query's k-th best score are pruned early. Once few candidates remain they are compacted, and the
remaining dimensions are read only for those candidates.
"""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from fareloom.llm.arrays import flatten_lists, run_start_mask
from fareloom.llm.runtime import hash_bucket, map_groups, shuffle_partitions

VALUES_PER_BLOCK = 2**21

_MIN_TILE_SIZE = 4096
_ROUNDING_MARGIN = 1e-9
_QUERY_BATCH_SIZE = 16
_SHORTLIST_FACTOR = 4
# Above this fraction of unpruned pairs, a matrix product over all candidates is cheaper than gathering.
_COMPACTION_THRESHOLD = 0.15


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all of its components are finite numbers."""
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``. Return null for an invalid vector."""
    return when(
        is_valid_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    queries_per_tile: int | None = None,
    candidates_per_tile: int | None = None,
    dimensions_per_step: int = 16,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs have vec_id and embedding; other columns are ignored. Returns query_id, rank (1-based), vec_id and
    score, with ties broken by ascending vec_id. If both inputs hold integers, scores are exact longs and a
    possible overflow raises an error; otherwise scores are doubles.

    Rows with a null id or an invalid vector are dropped. Shorter vectors, including empty ones, are zero-padded.
    Rows sharing an id are deduplicated, keeping the best score. If either input is empty, so is the result.

    Each side is replicated once per block of the other, so by default a block is as large as a task can hold:
    about ``VALUES_PER_BLOCK`` values, regardless of vector length.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    numeric_type = "long" if is_integral else "double"
    stats_exprs = count("*").alias("vectors"), greatest(
        F.max(array_size("embedding")), lit(1)
    ).alias("longest")
    query_stats, candidate_stats = (
        df.agg(*stats_exprs).first() for df in (queries, candidates)
    )
    block_size = max(
        1,
        VALUES_PER_BLOCK
        // max(query_stats.longest, candidate_stats.longest, _QUERY_BATCH_SIZE),
    )
    grid_rows = max(
        1, math.ceil(query_stats.vectors / (queries_per_tile or block_size))
    )
    min_grid_columns = min(
        shuffle_partitions(queries.sparkSession) // grid_rows,
        candidate_stats.vectors // _MIN_TILE_SIZE,
    )
    grid_columns = max(
        1,
        min_grid_columns,
        math.ceil(candidate_stats.vectors / (candidates_per_tile or block_size)),
    )
    first_in_row = hash_bucket(grid_rows, "vec_id") * grid_columns
    first_in_column = hash_bucket(grid_columns, "vec_id")
    row_tiles = sequence(first_in_row, first_in_row + grid_columns - 1)
    column_tiles = sequence(
        first_in_column, lit(grid_rows * grid_columns - 1), lit(grid_columns)
    )

    def replicate_to_tiles(
        tile_ids: Column, df: DataFrame, is_query: bool
    ) -> DataFrame:
        return (
            df.select(
                col("vec_id").cast("long"),
                col("embedding").cast(f"array<{numeric_type}>"),
            )
            .filter(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
            .select(
                "*", lit(is_query).alias("is_query"), explode(tile_ids).alias("tile")
            )
        )

    # Tiles are compute-heavy relative to their size in bytes, so AQE must not coalesce their partitions.
    tiles = replicate_to_tiles(row_tiles, queries, True).unionByName(
        replicate_to_tiles(column_tiles, candidates, False)
    )
    tile_results = map_groups(
        tiles.repartition(shuffle_partitions(queries.sparkSession), "tile"),
        "tile",
        _search_tile,
        f"query_id long, vec_id long, score {numeric_type}",
        k=k,
        skip_own_id=skip_own_id,
        step=dimensions_per_step,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class VerticalBlock:
    """Columnar block of candidates sorted by id, with dimensions ordered by descending sum of squares."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step: int, k: int) -> None:
        self.k = k
        self.order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self.columns = np.ascontiguousarray(vectors.T[self.order], float)
        self.steps = [
            slice(start, start + step) for start in range(0, len(self.order), step)
        ]
        self.remaining_norms = [
            np.linalg.norm(self.columns[step.stop :], axis=0) for step in self.steps
        ]
        self.largest_norm = np.linalg.norm(self.columns, axis=0).max(initial=0)
        # No id spans two segments, so the top candidates of k segments have k distinct ids.
        run_starts = np.flatnonzero(run_start_mask(ids))
        self.stretches = list(
            pairwise(
                [
                    *run_starts[:: max(1, len(run_starts) // (_SHORTLIST_FACTOR * k))],
                    len(ids),
                ]
            )
        )

    def survivors(
        self, queries: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the ``allowed`` pairs that remain after top-k pruning."""
        score_bounds = np.linalg.norm(queries, axis=1) * self.largest_norm
        if queries.dtype.kind == "i" and score_bounds.max() >= 2.0**63:
            raise OverflowError(
                "the inner products of these vectors may not fit 64 bits"
            )
        queries = queries[:, self.order].astype(float)
        steps = zip(self.steps, self.remaining_norms, strict=True)
        scores = np.where(allowed, 0.0, -math.inf)
        is_active = allowed
        thresholds = np.full(len(queries), np.finfo(float).min)

        for step, norms in steps:
            scores += queries[:, step] @ self.columns[step]
            thresholds = np.maximum(
                thresholds,
                self._assured(queries, scores) - _ROUNDING_MARGIN * score_bounds,
            )
            upper_bounds = (
                np.outer(np.linalg.norm(queries[:, step.stop :], axis=1), norms)
                + scores
            )
            is_active = upper_bounds >= thresholds[:, None]
            if np.count_nonzero(is_active) <= _COMPACTION_THRESHOLD * is_active.size:
                break

        query_indices, candidate_indices = np.nonzero(is_active)
        scores = scores[query_indices, candidate_indices]
        for step, norms in steps:
            scores += np.einsum(
                "pd,dp->p",
                queries[query_indices, step],
                self.columns[step].take(candidate_indices, axis=1),
            )
            upper_bounds = (
                np.linalg.norm(queries[:, step.stop :], axis=1)[query_indices]
                * norms[candidate_indices]
                + scores
            )
            is_active = upper_bounds >= thresholds[query_indices]
            query_indices = query_indices[is_active]
            candidate_indices = candidate_indices[is_active]
            scores = scores[is_active]
        return query_indices, candidate_indices

    def _assured(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by fully scoring each segment's best partial match."""
        if len(self.stretches) < self.k:
            return np.full(len(queries), -math.inf)
        best_indices = np.stack(
            [
                start + scores[:, start:end].argmax(axis=1)
                for start, end in self.stretches
            ],
            axis=1,
        )
        full_scores = np.einsum("qd,dql->ql", queries, self.columns[:, best_indices])
        full_scores[np.isinf(np.take_along_axis(scores, best_indices, axis=1))] = (
            -math.inf
        )
        return np.sort(full_scores, axis=1)[:, -self.k]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _top_k_per_query(pairs: pa.Table, k: int) -> pa.Table:
    deduplicated = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    ranked = deduplicated.sort_by(
        [
            ("query_id", "ascending"),
            ("score_max", "descending"),
            ("vec_id", "ascending"),
        ]
    )
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < k
    ).rename_columns(pairs.column_names)


def _first_copies_mask(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return a mask selecting the ``max_copies`` smallest distinct ids per vector. Rows must be sorted by id."""
    ids_by_vector: dict[bytes, set[int]] = defaultdict(set)
    keep_mask = np.zeros(len(ids), bool)
    for row, (vec_id, vector) in enumerate(zip(ids.tolist(), vectors, strict=True)):
        seen_ids = ids_by_vector[vector.tobytes()]
        if len(seen_ids) < max_copies and vec_id not in seen_ids:
            seen_ids.add(vec_id)
            keep_mask[row] = True
    return keep_mask


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool, step: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    vectors = _to_padded_matrix(tile["embedding"])
    is_query = tile["is_query"].to_numpy()
    query_rows = np.flatnonzero(is_query)
    candidate_rows = np.flatnonzero(~is_query)
    # Duplicate vectors tie, so only the first k are needed, plus one in case the query's own id is excluded.
    candidate_rows = candidate_rows[
        _first_copies_mask(ids[candidate_rows], vectors[candidate_rows], k + 1)
    ]
    block = VerticalBlock(ids[candidate_rows], vectors[candidate_rows], step, k)

    def compute_exact_top_k(left: np.ndarray, right: np.ndarray) -> pa.Table:
        scores = (vectors[left] * vectors[right]).sum(axis=1)
        return _top_k_per_query(
            pa.table({"query_id": ids[left], "vec_id": ids[right], "score": scores}), k
        )

    results = [compute_exact_top_k(query_rows[:0], candidate_rows[:0])]
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch_rows = query_rows[start : start + _QUERY_BATCH_SIZE]
        query_indices, candidate_indices = block.survivors(
            vectors[batch_rows],
            (ids[batch_rows, None] != ids[candidate_rows]) | (not skip_own_id),
        )
        results.append(
            compute_exact_top_k(
                batch_rows[query_indices], candidate_rows[candidate_indices]
            )
        )
    return _top_k_per_query(pa.concat_tables(results), k)

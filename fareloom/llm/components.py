"""Distributed connected components of a graph."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from fareloom.llm.runtime import hash_bucket, lookup, map_batches, map_groups, store

EDGES_PER_TASK = 2**20

_EDGE_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Given edges as id pairs, map each ``node`` to ``root``, the smallest id in its component. Roots have no row.

    Each iteration contracts partitions of about ``EDGES_PER_TASK`` edges to stars, then points nodes at their
    grandparents (pointer jumping). ``max_edges`` is an upper bound on the edge count and only sets the number of
    partitions. Edges are hash-partitioned by their larger endpoint, which has one edge per partition after
    contraction, so no task receives a large star.
    """
    num_partitions = max(1, math.ceil(max_edges / EDGES_PER_TASK))
    edges = map_batches(
        edges,
        lambda batches: iter(_contract_to_stars(batches).to_batches()),
        _EDGE_SCHEMA,
    )
    while True:
        bucketed_edges = edges.withColumn("part", hash_bucket(num_partitions, "node"))
        edges = store(
            map_groups(
                bucketed_edges,
                "part",
                lambda group: _contract_to_stars(group.to_batches()),
                _EDGE_SCHEMA,
            ),
            "stars",
        )
        endpoints = edges.unionByName(
            edges.select(col("root").alias("node")), allowMissingColumns=True
        )
        is_converged = (count("root") == 0) | (count("*") == 1)
        nodes = endpoints.groupBy("node").agg(
            F.min("root").alias("next_root"), is_converged.alias("is_settled")
        )
        unconverged_nodes = nodes.filter("NOT is_settled").selectExpr(
            "node AS root", "next_root"
        )
        if unconverged_nodes.isEmpty():
            return edges
        edges = edges.join(lookup(unconverged_nodes, "chains"), "root", "left")
        edges = edges.select("node", coalesce("next_root", "root").alias("root"))


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> pa.Table:
    edge_arrays = [
        np.empty((2, 0), np.int64),
        *(np.stack((batch[0], batch[1])) for batch in batches),
    ]
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})

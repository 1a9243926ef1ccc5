"""Find connected components of a similarity graph by contracting edges within partitions, then across them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs
from cohortwatch.llm.arrays import to_numpy_columns
from cohortwatch.operators.components import connected_components, relabel
from cohortwatch.operators.skew import LookupTable

BATCHES_PER_CHUNK = 100


def label_connected_components(edges_df: DataFrame, n_edges: int) -> LookupTable:
    """Map each `node` in the edge list (`a`, `b`) to a `label`, the representative node of its component.

    Each task contracts its own edges. Local components that share a node are connected by bridge edges,
    so the iterative distributed algorithm only has to run on the bridge graph.
    """
    local_components = (
        edges_df.hint("rebalance", "a")
        .mapInArrow(_contract_edges, "node long, root long")
        .groupBy("node")
    )
    local_components = LookupTable.of(
        local_components.agg(
            *exprs("min(root) AS label", "collect_set(root) AS roots")
        ),
        "parts",
        2 * n_edges,
    )
    bridge_edges_df = local_components.rows.where("size(roots) > 1").selectExpr(
        "label AS a", "explode(roots) AS b"
    )
    if bridge_edges_df.isEmpty():
        return local_components.select("node", "label")
    merged_components = connected_components(bridge_edges_df, n_edges)
    return LookupTable.of(
        relabel(
            local_components.rows.select("node", "label"), "label", merged_components
        ),
        "labels",
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CHUNK):
        nodes, endpoints = np.unique(
            np.stack(to_numpy_columns(pa.Table.from_batches(chunk), "a", "b")),
            return_inverse=True,
        )
        yield pa.record_batch(
            {"node": nodes, "root": nodes[_find_roots(len(nodes), *endpoints)]}
        )


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def spanning_forest(
    n_nodes: int, left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the edge indices of a maximum spanning forest, using Boruvka's algorithm."""
    edges = np.argsort(-weights, kind="stable")
    forest = np.empty(0, np.int64)
    roots = np.arange(n_nodes)
    while len(edges := edges[roots[left[edges]] != roots[right[edges]]]):
        best_ranks = np.full(n_nodes, len(edges))
        for endpoints in (left, right):
            np.minimum.at(best_ranks, roots[endpoints[edges]], np.arange(len(edges)))
        forest = np.union1d(forest, edges[best_ranks[best_ranks < len(edges)]])
        roots = _find_roots(n_nodes, left[forest], right[forest])
    return forest

"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from somnigrid.functions.expressions import exprs
from somnigrid.operators.salted import join_salted_summary, salt_expr, aggregate_salted
from somnigrid.storage import Materializer

EDGES_PER_BATCH = 500_000


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, for nodes 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_edges(edges: DataFrame, at_once: int) -> DataFrame:
    """Replace each batch of edges with a star forest that has the same connectivity, without a shuffle."""

    def build_star_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, endpoint_indices = np.unique(
            [column.to_numpy() for column in pa.Table.from_batches(batches)],
            return_inverse=True,
        )
        roots = nodes[
            find_component_roots(len(nodes), *endpoint_indices.reshape(2, -1))
        ]
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= at_once:
                yield build_star_forest(buffer)
                buffer = []
        if buffer:
            yield build_star_forest(buffer)

    return edges.coalesce(1 + edges.count() // at_once).mapInArrow(
        contract_partition, "node BIGINT, root BIGINT"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(*exprs("sum(points) - min(points) AS extra"))
        .filter("extra > 0")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (hub, other)"
    ).selectExpr("*", salt_expr("other"))
    hub_roots = aggregate_salted(
        symmetric_edges, "hub", "least(hub, min(other)) AS root"
    )
    return join_salted_summary(
        symmetric_edges.filter("other > hub"), hub_roots, "hub"
    ).selectExpr("other AS node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    salted_edges = edges.selectExpr("*", salt_expr("root"))
    edges_with_min = join_salted_summary(
        salted_edges,
        aggregate_salted(salted_edges, "node", "min(root) AS least"),
        "node",
    )
    return edges_with_min.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def connected_components(
    edges: DataFrame, materialize: Materializer, at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges must satisfy ``node`` > ``root``. Roots get no row of their own in the output.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until convergence. Before each iteration, each task contracts its local edges in batches of ``at_once``.
    """
    while not _is_star_forest(
        edges := materialize(_contract_edges(edges.select("node", "root"), at_once))
    ):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges

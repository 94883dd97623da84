"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_summary
from tallyloom.scratch import materialize

_EDGE_COLUMNS = ["node", "root"]


def connected_components(pairs_df: DataFrame, batch_edges: int = 500_000) -> DataFrame:
    """Return (node, root) for every node connected to another, where root is the lowest id in its component.

    `pairs_df` holds the edges as bigint columns (a, b). Each task first contracts its partition into stars,
    `batch_edges` edges at a time. Edges then point from higher to lower ids, and a node's parent is the lowest
    id it points to. Each iteration links every node to its grandparent and moves all other edges to their
    endpoints' parents, until only stars remain (Liu and Tarjan, 2019). Every iteration is materialized to
    truncate the lineage and tolerate executor loss.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer = [batch]
            while (
                sum(map(len, buffer)) < batch_edges
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
            edges = np.array(
                [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
            )
            yield pa.record_batch(list(_contract_to_stars(edges)), names=_EDGE_COLUMNS)

    edges_df = _orient_edges(pairs_df).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        parents_df = materialize(_find_unconverged_nodes(edges_df))
        if not parents_df.count():
            return edges_df.union(edges_df.select("root", "root").distinct())
        for endpoint in _EDGE_COLUMNS:
            edges_df = join_summary(
                edges_df, parents_df.toDF(endpoint, f"{endpoint}_parent"), [endpoint]
            )
        relink_exprs = (
            "if(root != node_parent, node_parent, node) AS a",
            "coalesce(root_parent, root) AS b",
        )
        edges_df = _orient_edges(edges_df.selectExpr(*relink_exprs))


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return (node, parent) for nodes with multiple outgoing edges, or with both outgoing and incoming edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, root, root, bigint(NULL)) AS (node, parent)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("edges")
    )
    return degrees_df.filter("parent IS NOT NULL AND edges > 1").drop("edges")


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Link each non-root node to the lowest id in its component. Input and output are 2 x N endpoint arrays."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[parents]])[:, nodes != nodes[parents]]

"""Distributed connected components for arbitrary graphs, without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tickmood.operators.lookup import salted_join
from tickmood.workspace import checkpoint_dataframe


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node, given edges as two integer columns.

    Component roots are omitted. In each iteration, every task first contracts its local edges into star graphs.
    Pointer jumping then moves each node to its grandparent, until only stars remain. The edge count never grows.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, count = [], 0
        for batch in batches:
            buffer = [*buffer, batch]
            count = count + len(batch)
            if count >= edges_per_task:
                yield _build_local_stars(buffer)
                buffer, count = [], 0
        if buffer:
            yield _build_local_stars(buffer)

    edges = _orient_edges(edges, edges[0], edges[1])
    while True:
        edges = checkpoint_dataframe(edges)
        n_tasks = max(-(-edges.count() // edges_per_task), 1)
        edges = checkpoint_dataframe(
            edges.coalesce(n_tasks).mapInArrow(
                contract_partition, "node long, component long"
            )
        )
        if n_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = _shortcut_to_grandparents(edges)


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return (
        edges.where(src != dst)
        .select(greatest(src, dst), least(src, dst))
        .toDF("node", "component")
    )


def _build_local_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the smallest node in its local component."""
    columns = pa.Table.from_batches(batches).columns
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in columns]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "component": nodes[root[is_leaf]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("node", "true AS points").union(
        edges.selectExpr("component", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.where("points AND degree > 1").isEmpty()


def _shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    """Point each node to its grandparent and move its other edges to its parent (its smallest neighbour)."""
    parents = edges.groupBy("node").agg(F.min("component").alias("parent"))
    joined = salted_join(edges, parents, ["node"], "inner")
    joined = salted_join(
        joined, parents.toDF("component", "beyond"), ["component"], "left"
    )
    src = when(col("component") == col("parent"), col("node")).otherwise(col("parent"))
    return _orient_edges(joined, src, coalesce("beyond", "component")).distinct()

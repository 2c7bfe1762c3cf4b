"""Distributed connected components over a partitioned edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from homelake.operators.joins import join_lookup
from homelake.session import materialize_summary

EDGE_SCHEMA = "node bigint, parent bigint"


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract each component to a star, with one ``EDGE_SCHEMA`` row from each other node to its smallest node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[has_parent], nodes[roots[has_parent]]], ["node", "parent"]
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        edges = pa.Table.from_batches(buffered_batches)
        yield to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    Input and output follow ``EDGE_SCHEMA``. Two steps alternate, as in the star algorithms of Kiveris et al. (2014):
    each task contracts its partition of the edges to stars, then pointer jumping moves each node to its grandparent,
    if it has one. Neither step adds edges. Edges are partitioned by node and never by parent, which avoids skew from
    a huge component ending up in one task.
    """
    edges = materialize_summary(edges)
    n_partitions = 1 + edges.count() // links_per_task
    while True:
        star_edges = materialize_summary(
            edges.repartition(n_partitions, "node").mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        grouped_endpoints = star_edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (parent, above)"
        ).groupBy("parent")
        parent_updates = materialize_summary(
            grouped_endpoints.agg(
                F.min("above").alias("above"), count("*").alias("n")
            ).filter("above IS NOT NULL AND n > 1")
        )
        if parent_updates.isEmpty():
            return star_edges
        joined_edges = join_lookup(
            star_edges, parent_updates.drop("n"), ["parent"], "left"
        )
        edges = joined_edges.selectExpr("node", "coalesce(above, parent) AS parent")

"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from streamgauge.llm.frames import summarize, with_group_aggregates
from streamgauge.session import register_package_by_value
from streamgauge.storage import materialize

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns, one per endpoint. With large-star and small-star steps (Kiveris et
    al., 2014), the number of iterations grows only logarithmically with component size. Before each
    iteration, every task merges its ``LINKS_PER_TASK`` edges locally. Iteration stops when the
    edges form a star forest, which is guaranteed once the remaining edges fit in one task.
    """
    register_package_by_value()
    endpoint_columns = edges.columns
    edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    while True:
        edges = materialize(edges.filter(col("node") != col("root")))
        num_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
        edges = materialize(
            edges.coalesce(num_tasks).mapInArrow(_merge_local_components, EDGE_SCHEMA)
        )
        if num_tasks == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges))).distinct()


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    parents = summarize(edges, ["node"], F.min("root").alias("parent"))
    with_parent = edges.join(parents.withColumnRenamed("node", "root"), "root", "left")
    return with_parent.select("node", coalesce("parent", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_parent = with_group_aggregates(edges, ["node"], F.min("root").alias("parent"))
    node = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
    return with_parent.select(node.alias("node"), col("parent").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).count() == 0


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= LINKS_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = nodes[local_roots(len(nodes), *endpoint_indices)]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )

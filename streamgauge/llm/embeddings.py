"""Near-duplicate embedding detection using spherical k-means cells and per-cell cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
)

from streamgauge.llm.arrays import sizes_to_offsets, to_list_array, segment_ids
from streamgauge.llm.components import connected_components, local_roots
from streamgauge.llm.frames import (
    bounded_sample,
    store,
    summarize,
    with_group_aggregates,
)
from streamgauge.session import register_package_by_value, task_count
from streamgauge.storage import materialize

BLOCK_ROWS = 1024
_FEWEST_BLOCK_ROWS = 64
_SAMPLES_PER_CELL = 32
_FEWEST_SAMPLES_PER_CELL = 16
_ITERATIONS = 10
_SIMILARITIES_AT_ONCE = 2**21


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    probes: int = 5,
    max_sample_values: int = 2**24,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two ``embedding`` values are linked if they share a cell and their double-precision cosine
    similarity is at least ``threshold``. Each vector is assigned to its ``probes`` nearest cells to
    catch pairs near cell boundaries. ``component_id`` is the smallest id in the connected
    component, and that vector is kept. Identical vectors are always linked. Vectors of different
    lengths are never linked, nor are null, empty or zero vectors, or those containing a null or
    non-finite value. Rows are deduplicated by ``vec_id``.

    Centroids are fitted on a sample of at most ``max_sample_values`` scalars, which also bounds
    their broadcast size. All vectors are then assigned to cells. Large cells are split into blocks,
    and each block pair emits link counts and spanning edges instead of every matching pair.
    """
    if probes < 1 or not -1 <= threshold <= 1:
        raise ValueError("a vector needs a cell, and a cosine lies between -1 and 1")
    register_package_by_value()
    rows = vectors.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    rows = store(rows.dropDuplicates(["vec_id"]), "vectors")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(is_finite & exists("vector", lambda value: value != 0))
    duplicate_aggs = [F.min("vec_id").alias("first_id"), count("*").alias("copies")]
    members = store(
        with_group_aggregates(valid_rows, ["vector"], *duplicate_aggs),
        "distinct-vectors",
    )
    distinct_vectors = members.filter(col("vec_id") == col("first_id")).drop("first_id")

    tiles = _build_tiles(distinct_vectors, threshold, probes, max_sample_values)
    tile_links = materialize(
        tiles.groupBy("cell", "length", "low", "high").applyInArrow(
            lambda tile: _link_similar_vectors(tile, threshold),
            "first_id bigint, root bigint, links bigint",
        )
    )
    edges = tile_links.select("first_id", "root").union(
        members.select("vec_id", "first_id")
    )
    roots = connected_components(edges).withColumnRenamed("node", "vec_id")
    near_duplicate_counts = summarize(
        tile_links, ["first_id"], F.sum("links").alias("links")
    )
    link_counts = members.join(near_duplicate_counts, "first_id", "left").select(
        "vec_id", (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    )
    component_id = coalesce("root", "vec_id")
    return (
        rows.join(link_counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )


def spherical_kmeans(sample: np.ndarray, n_cells: int, max_cosine: float) -> np.ndarray:
    """Fit up to ``n_cells`` unit-norm centroids to a shuffled sample of unit vectors.

    No two centroids have a cosine similarity above ``max_cosine``. Otherwise a dense cluster of
    near-duplicates could be split across more cells than a vector probes, and links would be missed.
    """
    centroids = _drop_close_centroids(sample[:n_cells], max_cosine)
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return _drop_close_centroids(centroids, max_cosine)


def nearest_cells(vectors: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's top ``k`` centroids by cosine similarity."""
    nearest = np.zeros((len(vectors), min(k, len(centroids))), np.int32)
    batch_size = max(1, _SIMILARITIES_AT_ONCE // len(centroids))
    for start in range(0, len(vectors), batch_size):
        cosines = vectors[start : start + batch_size] @ centroids.T
        for rank in range(nearest.shape[1]):
            nearest[start : start + batch_size, rank] = best = cosines.argmax(axis=1)
            cosines[np.arange(len(best)), best] = -np.inf
    return nearest


def _drop_close_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid <= max_cosine
    return centroids[keep_mask]


def _build_tiles(
    vectors: DataFrame, threshold: float, probes: int, max_sample_values: int
) -> DataFrame:
    """Assign vectors to cells and replicate each to every tile (``low``, ``high``) of its blocks."""
    spark = vectors.sparkSession
    n_vectors, width = vectors.agg(count("*"), mode(size("vector"), True)).first()
    width = width or 1
    # This cell count balances the cost of assignment against that of pairwise comparison.
    n_cells = math.ceil(probes * math.sqrt(n_vectors / 2))
    limit = max(1, min(n_cells * _SAMPLES_PER_CELL, max_sample_values // width))
    sample = bounded_sample(vectors.filter(size("vector") == width), limit, "vec_id")
    sample = _to_unit_vectors(sample.toArrow()["vector"].combine_chunks(), width)
    if len(sample):
        n_cells = max(1, min(n_cells, len(sample) // _FEWEST_SAMPLES_PER_CELL))
        centroids = spherical_kmeans(sample, n_cells, max_cosine=2 * threshold - 1)
    else:
        centroids = np.zeros((1, width), np.float32)

    assigned = store(
        vectors.withColumn("cells", _assign_cells(vectors, centroids, probes)), "cells"
    )
    assigned = assigned.withColumn("length", size("vector")).withColumn(
        "cell", explode("cells")
    )
    block_rows = min(
        BLOCK_ROWS, max(_FEWEST_BLOCK_ROWS, n_vectors * probes // task_count(spark))
    )
    n_parts = ceil(count("*") / block_rows).alias("parts")
    return (
        with_group_aggregates(assigned, ["cell", "length"], n_parts)
        .withColumn("part", pmod(xxhash64("vec_id"), col("parts")))
        .withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("parts", "other")
    )


def _assign_cells(rows: DataFrame, centroids: np.ndarray, probes: int) -> Column:
    centroids_bc = rows.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            nearest = nearest_cells(
                _to_unit_vectors(batch, centroids_bc.value.shape[1]),
                centroids_bc.value,
                probes,
            )
            yield to_list_array(
                np.arange(len(batch) + 1) * nearest.shape[1], nearest.ravel()
            )

    return arrow_udf(assign_batches, "array<int>")("vector")


def _to_scaled_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``width`` columns.

    Each row is scaled by a power of two so that squaring its values cannot overflow.
    """
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    rows = segment_ids(offsets)
    columns = np.arange(len(rows)) - offsets[rows]
    in_bounds = columns < width
    matrix = np.zeros((len(vectors), width))
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return L2-normalized vectors as float32, which is precise enough for cell assignment."""
    unit_vectors = np.zeros((len(vectors), width), np.float32)
    for start in range(0, len(vectors), BLOCK_ROWS):
        matrix = _to_scaled_matrix(vectors[start : start + BLOCK_ROWS], width)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        unit_vectors[start : start + BLOCK_ROWS] = matrix / np.where(
            norms > 0, norms, 1
        )
    return unit_vectors


def _link_similar_vectors(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's neighbor count and the smallest id in its tile-local component."""
    tile = tile.sort_by("vec_id")
    cell, length, low, high = (
        tile[name][0].as_py() for name in ("cell", "length", "low", "high")
    )
    ids, copies, parts = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "part")
    )
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks(), length)
    norms = np.linalg.norm(matrix, axis=1)
    low_rows = np.flatnonzero(parts == low)
    high_rows = np.flatnonzero(parts == high)
    is_similar = (
        matrix[low_rows]
        @ matrix[high_rows].T
        / np.outer(norms[low_rows], norms[high_rows])
        >= threshold
    )
    left, right = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    left, right = low_rows[left], high_rows[right]

    # Count a pair that shares several cells only in the lowest-numbered one.
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1).T
    for left_cells, right_cells in product(np.where(cells < cell, cells, -1), cells):
        keep_mask = left_cells[left] != right_cells[right]
        left, right = left[keep_mask], right[keep_mask]

    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[local_roots(len(ids), left, right)]
    tile_links = pa.table(
        {"first_id": ids, "root": roots, "links": link_counts.astype(np.int64)}
    )
    return tile_links.filter(link_counts > 0)

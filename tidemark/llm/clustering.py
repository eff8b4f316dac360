"""Centroid clustering of embeddings over a VA-file (vector approximation).

Each component of a vector becomes a whole number. The approximation of a vector holds, per
component, the number of the cell it lies in: 16 cells of about equal population, four bits. For a
centroid, a lookup table gives the least and the greatest squared distance to each cell, so 64 lookups
give an interval for the distance to the whole vector. Mostly one centroid's interval lies below all
others and decides. Only where intervals overlap is the full vector looked at.

A round reads the table once, and each task returns one sum per cluster. All sums are whole numbers,
so neither the order of rows nor their partitioning changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import Staging

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
CELLS = 16
# Components stop here, so that every squared distance fits a long.
LARGEST = 1 << 27
BLOCK = 4096  # vectors looked up at a time


def _whole(dimensions: int, scale: int):
    """Vectors of whole numbers; others than finite ones of the right length go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            right = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
            kept = pa.RecordBatch.from_arrays([batch.column("vec_id"), column], ["vec_id", "embedding"]).filter(right)
            values = kept.column("embedding").flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)
            ids, rows = kept.column("vec_id").filter(pa.array(finite)), np.clip(np.floor(values[finite] * scale), -LARGEST, LARGEST).astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.array([r.tobytes() for r in rows], pa.binary()), pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * dimensions, pa.array(rows.ravel()))], ["vec_id", "vector", "parts"])

    return run


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, width), kind)
    start = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.uint8)[start : start + len(column) * width * np.dtype(kind).itemsize].view(kind).reshape(-1, width)


class Cells:
    """Borders of the cells of every dimension: cell i of dimension d holds edges[d, i] up to edges[d, i + 1] - 1."""

    def __init__(self, edges: np.ndarray):
        self.edges = edges

    def approximate(self, vectors: np.ndarray) -> np.ndarray:
        """Cells of all components, two in a byte."""
        cells = np.empty(vectors.shape, np.uint8)
        for d, edges in enumerate(self.edges):
            cells[:, d] = np.searchsorted(edges[1:-1], vectors[:, d], "right")
        return cells[:, ::2] << 4 | cells[:, 1::2]

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance of each centroid's component to each cell: (dimension, cell, centroid)."""
        low, high = self.edges[:, :-1, None], self.edges[:, 1:, None] - 1
        at = centroids.T[:, None, :]
        outside = np.maximum(np.maximum(low - at, at - high), 0)
        return outside**2, np.maximum(np.abs(at - low), np.abs(at - high)) ** 2


def nearest(vectors: np.ndarray, approximations: np.ndarray, cells: Cells, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of the nearest centroid of each vector (of equally near ones the smaller), and how many vectors were looked at in full."""
    least, greatest = cells.tables(centroids)
    found, full = np.zeros(len(vectors), np.int32), 0
    for at in range(0, len(vectors), BLOCK):
        packed = approximations[at : at + BLOCK]
        lower = np.zeros((len(packed), len(centroids)), np.int64)
        upper = np.zeros_like(lower)
        for d in range(vectors.shape[1]):
            cell = packed[:, d // 2] >> 4 if d % 2 == 0 else packed[:, d // 2] & 15
            lower += least[d][cell]
            upper += greatest[d][cell]
        possible = lower <= upper.min(axis=1)[:, None]
        found[at : at + BLOCK] = possible.argmax(axis=1)
        open_ = np.flatnonzero(possible.sum(axis=1) > 1)
        full += len(open_)
        row, centroid = np.nonzero(possible[open_])
        exact = np.full((len(open_), len(centroids)), np.iinfo(np.int64).max)
        exact[row, centroid] = squared_distance(vectors[at + open_[row]], centroids[centroid])
        found[at + open_] = exact.argmin(axis=1)
    return found, full


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a.astype(np.int64) - b) ** 2).sum(axis=1)


def _approximated(cells: Cells, dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = cells.approximate(_matrix(batch.column("vector"), np.int32, dimensions))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), pa.array([r.tobytes() for r in packed], pa.binary())], ["vec_id", "vector", "cells"])

    return run


def _sums(cells: Cells, centroids: np.ndarray):
    """Per task and cluster: number of vectors, and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        count, total = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.int32, dimensions)
            found, _ = nearest(vectors, _matrix(batch.column("cells"), np.uint8, dimensions // 2), cells, centroids)
            count += np.bincount(found, minlength=k)
            for c in np.unique(found):
                total[c] += vectors[found == c].sum(axis=0, dtype=np.int64)
        cluster, dimension = np.divmod(np.arange(k * dimensions), dimensions)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(dimension), pa.array(count[cluster]), pa.array(total.ravel())], ["cluster", "dimension", "n", "total"])

    return run


def _assigned(cells: Cells, centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), np.int32, centroids.shape[1])
            found, _ = nearest(vectors, _matrix(batch.column("cells"), np.uint8, centroids.shape[1] // 2), cells, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found), pa.array(squared_distance(vectors, centroids[found]))], ["vec_id", "cluster", "distance"])

    return run


def _cells(vectors: DataFrame, dimensions: int) -> Cells:
    """Cells that hold about equally many vectors each; only their borders reach the driver."""
    cuts = [i / CELLS for i in range(1, CELLS)]
    part = lambda d: F.col("parts")[d]
    stats = vectors.agg(*(F.array_sort(F.concat(F.percentile_approx(part(d), cuts, 200), F.array(F.min(part(d)), F.max(part(d)) + 1))) for d in range(dimensions)))
    return Cells(np.array(stats.first(), np.int64))


def cluster_vectors(
    spark: SparkSession, embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector of ``embeddings`` (vec_id, embedding), and the centroids.

    A component x counts as floor(scale * x). Vectors of another length or with a null or non-finite
    component are left out. The first centroids are vectors chosen by a hash of their vec_id. A round
    assigns each vector to the nearest centroid, then moves each centroid to the floored mean of its
    vectors; one without vectors stays. Repeated rows count as often as they occur; there are fewer
    clusters than asked for if there are fewer vectors. ``dimensions`` must be even.
    """
    staging = Staging(spark, "clusters")
    columns = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors = staging.save(columns.mapInArrow(_whole(dimensions, scale), "vec_id long, vector binary, parts array<int>"))
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "parts").limit(clusters)
    centroids = np.array([r.parts for r in chosen.select("parts").collect()], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    cells = _cells(vectors, dimensions)
    table = staging.save(vectors.select("vec_id", "vector").mapInArrow(_approximated(cells, dimensions), "vec_id long, vector binary, cells binary"))
    for _ in range(rounds):
        sums = table.mapInArrow(_sums(cells, centroids), "cluster long, dimension long, n long, total long")
        # A few numbers for each cluster.
        for r in sums.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect():
            centroids[r.cluster, r.dimension] = r.total // r.n
    return staging.save(table.mapInArrow(_assigned(cells, centroids), "vec_id long, cluster int, distance long")), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance, and how tight its cluster and the whole clustering are."""
    found, centroids = cluster_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    tight = {r.cluster: r.distance for r in found.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}  # one row for each cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame([(i, tight.get(i), sum(tight.values()), d) for i, d in enumerate(digests)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

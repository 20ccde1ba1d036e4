"""Centroid clustering of vectors that lie in blocks along a space-filling curve.

Vectors are ordered along a Hilbert curve through a few fixed directions and
cut into blocks, so that a block holds vectors that are close together.  Each
block keeps the least and greatest value of every component.  A centroid whose
least distance to that box exceeds another centroid's greatest distance can't
be the nearest of any vector in it, so each round compares a block's vectors
with the few centroids that are left.

Components are whole numbers and all arithmetic is exact, so the result does
not depend on how the vectors are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from cdrflow.llm.batches import map_rows, to_batches
from cdrflow.workspace import materialize

DIMENSIONS, SCALE = 64, 256
CLUSTERS, ROUNDS, SEED = 40, 5, 2
BLOCK_VECTORS = 1024
# Squared distances between vectors of this size still fit 64 bits.
LARGEST = 1 << 27
# Below this size a double holds every squared distance exactly, and products of matrices are fast.
EXACT_AS_DOUBLE = 1 << 22
CURVE_BITS, CURVE_DIMENSIONS = 5, 12
BLOCKS = "ids binary, vectors binary, low binary, high binary"


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells, one per row, with ``bits`` bits in each coordinate.

    Cells that follow each other on the curve are neighbours in the grid.
    """
    cells = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    # Undo the turns and reflections that the curve makes at each level, from the coarsest to the finest.
    level = top
    while level > 1:
        below = level - 1
        for axis in cells:
            set_here = (axis & level) != 0
            exchanged = np.where(set_here, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(set_here, below, exchanged)
            axis ^= exchanged
        level >>= 1
    # The bits, taken level by level, count along the curve in Gray code.
    gray = np.stack([(axis >> bit) & 1 for bit in range(bits - 1, -1, -1) for axis in cells])
    digits = np.bitwise_xor.accumulate(gray, axis=0)
    return np.bitwise_or.reduce(digits << np.arange(len(digits))[::-1, None], axis=0)


def _directions(dimensions: int) -> np.ndarray:
    """Fixed directions that each mix all components, so that no component decides alone where a vector lies."""
    return np.random.default_rng(SEED).standard_normal((dimensions, CURVE_DIMENSIONS)) / dimensions**0.5


def _kept(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, vector`` with components as whole numbers, for vectors that are complete and finite."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return vectors.where("vec_id IS NOT NULL").where((F.size("embedding") == dimensions) & usable).select(
        F.col("vec_id").cast("long"), scaled.alias("vector")
    )


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of ``vec_id, vector`` batches."""
    for batch in batches:
        yield batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, dimensions)


def _spread(kept: DataFrame, dimensions: int) -> np.ndarray:
    """Mean and standard deviation of the vectors along each direction, which set the curve's cells."""
    directions, fields = _directions(dimensions), _parse_datatype_string("n long, total array<double>, squares array<double>")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        along = (vectors @ directions for _, vectors in _matrices(batches, dimensions))
        yield from to_batches(((len(x), x.sum(0).tolist(), (x**2).sum(0).tolist()) for x in along), fields)

    columns = [F.sum(F.col(name)[i]) for name in ("total", "squares") for i in range(CURVE_DIMENSIONS)]
    n, *values = kept.mapInArrow(sums, fields).agg(F.sum("n"), *columns).first()
    if not n:
        return np.zeros((2, CURVE_DIMENSIONS))
    mean, square = np.array(values).reshape(2, -1) / n
    return np.array([mean, np.sqrt(np.maximum(square - mean**2, 0))])


def _blocks(kept: DataFrame, dimensions: int) -> DataFrame:
    """The vectors in blocks along the curve, each with the box that holds it."""
    mean, deviation = _spread(kept, dimensions)
    directions, fields = _directions(dimensions), _parse_datatype_string("position long, vec_id long, vector binary")
    cells = 1 << CURVE_BITS
    width = np.maximum(deviation, 1e-9) * 6 / cells

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in _matrices(batches, dimensions):
            grid = np.clip((vectors @ directions - mean) // width + cells // 2, 0, cells - 1)
            data = vectors.astype("<i4").tobytes()
            rows = (data[i : i + 4 * dimensions] for i in range(0, len(data), 4 * dimensions))
            yield from to_batches(zip(hilbert_positions(grid, CURVE_BITS).tolist(), ids.tolist(), rows), fields)

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in batched(rows, BLOCK_VECTORS):
            _, ids, data = zip(*block)
            vectors = np.frombuffer(b"".join(data), dtype="<i4").reshape(-1, dimensions)
            yield np.array(ids, "<i8").tobytes(), vectors.tobytes(), vectors.min(0).tobytes(), vectors.max(0).tobytes()

    # Equal vectors are told apart by their ids, so that no position has to go to one task.
    ordered = kept.mapInArrow(place, fields).repartitionByRange("position", "vec_id")
    return materialize(map_rows(ordered.sortWithinPartitions("position", "vec_id"), pack, BLOCKS, 100), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest one of a vector in a box."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest**2).sum(1) <= (farthest**2).sum(1).min())


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its nearest centroid, the first of equally near ones, and the squared distance."""
    peak = max(np.abs(vectors).max(), np.abs(centroids).max())
    kind = np.float64 if peak < EXACT_AS_DOUBLE else np.int64
    vectors, centroids = vectors.astype(kind), centroids.astype(kind)
    distances = (vectors**2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(1)
    chosen = distances.argmin(1)
    return chosen, distances[np.arange(len(vectors)), chosen].astype(np.int64)


def _assigned(rows: Iterator[tuple], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``ids, vectors, clusters, distances`` of each block."""
    for ids, data, low, high in rows:
        vectors = np.frombuffer(data, dtype="<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
        near = candidates(np.frombuffer(low, "<i4").astype(np.int64), np.frombuffer(high, "<i4").astype(np.int64), centroids)
        chosen, distances = nearest_centroids(vectors, centroids[near])
        yield np.frombuffer(ids, "<i8"), vectors, near[chosen], distances


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; the sums come together component by component."""

    def sums(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts, totals = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for _, vectors, clusters, _ in _assigned(rows, centroids):
            counts += np.bincount(clusters, minlength=len(centroids))
            for cluster in np.unique(clusters):
                totals[cluster] += vectors[clusters == cluster].sum(0)
        yield from ((i, int(counts[i]), totals[i].tolist()) for i in np.flatnonzero(counts).tolist())

    found = map_rows(blocks, sums, "cluster int, n long, total array<long>")
    parts = found.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos")
    moved = centroids.copy()
    # One row for each component of each centroid, however many vectors there are.
    for cluster, pos, n, total in parts.agg(F.sum("n"), F.sum(F.col("col").cast("decimal(38,0)"))).collect():
        moved[cluster, pos] = int(total) // n
    return moved


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, dimensions: int = DIMENSIONS
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` of every usable vector.

    Takes ``vec_id, embedding``; other columns are ignored.  A component x
    counts as floor(256 x).  The first centroids are the vectors whose
    ``seed:vec_id`` has the least SHA-256.  Each round assigns every vector to
    the nearest centroid, the first of equally near ones, and moves the
    centroids to the means, rounded down; one without vectors stays.  Distances
    are squared; the inertias are their sums over the cluster and over all.

    Vectors without ``vec_id``, of another length, or with a component that is
    missing, not finite or of 2**19 or more in size are left out.  With fewer
    vectors than clusters, each starts a cluster.  Repeated rows are vectors of
    their own.
    """
    kept = _kept(vectors, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, dimensions)
    blocks = _blocks(kept, dimensions)
    for _ in range(rounds if first else 0):
        centroids = _moved(blocks, centroids)

    def assign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for ids, _, chosen, distances in _assigned(rows, centroids):
            yield from zip(ids.tolist(), chosen.tolist(), distances.tolist())

    found = materialize(map_rows(blocks, assign, "vec_id long, cluster int, distance long"), "clusters")
    # One row for each cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = sum(row.cluster_inertia for row in sums)
    totals = found.sparkSession.createDataFrame(
        [(row.cluster, row.cluster_inertia, inertia, centroids[row.cluster].tolist()) for row in sums],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", *totals.columns[1:])


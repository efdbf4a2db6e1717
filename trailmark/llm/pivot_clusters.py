"""Clusters of vectors around centroids, with distances to fixed pivots to rule most centroids out.

Every vector is stored once as integers, with its distances to a few fixed vectors, the pivots. In each round
the centroids' own distances to the pivots are computed. By the triangle inequality, a vector's distance to a
centroid is at least the difference between their distances to any pivot. Centroids whose bound exceeds the
distance to a centroid already measured are ruled out; the others get exact integer distances.

Tasks add up their vectors by cluster, so that a round sends only sums to be merged, a few numbers for each
centroid. All sums are exact, and results don't depend on how the table is split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import stored

PIVOTS = 12
#: Vectors compared at a time.
PART = 4096
#: Integers from here on are not accepted: their squared distances might not fit into a long.
LIMIT = 1 << 27
#: A bound must exceed a distance by this share before it rules a centroid out: square roots are rounded.
SLACK = 1e-9
RESULTS = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def spread_pivots(centroids: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the centroids, each the farthest from those before it."""
    chosen = centroids[:1]
    apart = squared(centroids, centroids[0])
    while len(chosen) < min(count, len(centroids)) and apart.max() > 0:
        far = centroids[apart.argmax()]
        chosen = np.concatenate([chosen, far[None]])
        apart = np.minimum(apart, squared(centroids, far))
    return chosen


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to a point, or to a point each."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the first."""
    from_pivots = np.sqrt(np.stack([squared(centroids, p) for p in pivots], axis=1).astype(float))
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - from_pivots[None, :, p]), out=bound)
    guess = bound.argmin(axis=1)
    least = squared(vectors, centroids[guess])
    possible = bound <= np.sqrt(least.astype(float))[:, None] * (1 + SLACK) + SLACK * (1 + to_pivots.max(axis=1))[:, None]
    best = guess.copy()
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k] & (guess != k))
        distance = squared(vectors[rows], centroid)
        nearer = (distance < least[rows]) | ((distance == least[rows]) & (k < best[rows]))
        best[rows[nearer]], least[rows[nearer]] = k, distance[nearer]
    return best, least


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def parts(batches: Iterator[pa.RecordBatch], size: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of a few thousand rows with their vectors and distances to pivots."""
    for whole in batches:
        for k in range(0, whole.num_rows, PART):
            batch = whole.slice(k, PART)
            yield batch, matrix(batch.column("vector"), size).astype(np.int64), matrix(batch.column("to_pivots"), width)


def cluster_sums(table: DataFrame, size: int, centroids: np.ndarray, pivots: np.ndarray) -> dict[int, list[int]]:
    """For each cluster that has vectors their number, the sum of their distances, and their sum by component."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), size + 2), object)
        for _, vectors, to_pivots in parts(batches, size, len(pivots)):
            best, distance = nearest(vectors, to_pivots, centroids, pivots)
            for k in np.unique(best):
                mine = best == k
                total[k] += [int(mine.sum()), sum(distance[mine].tolist()), *vectors[mine].sum(axis=0).tolist()]
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.repeat(used, size + 2), pa.int32()),
            "place": pa.array(np.tile(np.arange(size + 2), len(used)), pa.int32()),
            "part": pa.array([str(x) for x in total[used].ravel()], pa.string())})

    partial = table.select("vector", "to_pivots").mapInArrow(add_up, "cluster int, place int, part string")
    rows = partial.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    sums = {r.cluster: [0] * (size + 2) for r in rows}
    for r in rows:
        sums[r.cluster][r.place] = int(r.total)
    return sums


def whole_vector(vector: Column, size: int, scale: int) -> Column:
    """The vector as integers ``floor(scale * x)``, or null if it can't be used."""
    whole = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))
    fits = F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) < F.lit(LIMIT / scale)))
    return F.when((F.size(vector) == size) & fits, whole.cast("array<int>"))


def cluster_vectors(df: DataFrame, order: Callable[[Column], Column], clusters: int = 40, rounds: int = 5,
                    size: int = 64, scale: int = 256, key: str = "vec_id", vector: str = "embedding",
                    carry: list[str] | None = None) -> DataFrame:
    """The columns in ``carry`` (default: all) of each usable vector with ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and ``centroid``
    (integers), which replace columns of the same name.

    Usable are vectors of ``size`` finite components; their integers ``floor(scale * x)`` must be within
    2^27, or squared distances would not fit into a long. Other rows are left out. The first centroids are
    the vectors that come first by ``order``, an expression of the key; ties go by the vectors themselves.
    With fewer vectors than ``clusters`` each is a centroid. A cluster without vectors keeps its centroid.
    A table without usable vectors gives an empty one. Repeated rows count each time."""
    if clusters < 1 or size < 1:
        raise ValueError("there must be a cluster and a component at least")
    carry = [c for c in (df.columns if carry is None else carry) if c.lower() not in RESULTS]
    rows = df.select(*[F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)], order(F.col(key)).alias("place"),
                     whole_vector(F.col(vector), size, scale).alias("vector")).where("vector IS NOT NULL")
    # Written by the executors, so that the driver gets no more rows than there are clusters.
    first = stored(rows.select("place", "vector").orderBy("place", "vector").limit(clusters), "first_centroids")
    first = sorted((r.place or "", list(r.vector)) for r in first.collect())
    centroids = np.array([v for _, v in first], np.int64).reshape(-1, size)
    pivots = spread_pivots(centroids, PIVOTS) if len(centroids) else centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), size).astype(np.int64)
            distances = np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(float))
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * len(pivots), pa.int32()),
                                              pa.array(distances.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "to_pivots"])

    kept = rows.drop("place")
    table = kept.withColumn("to_pivots", F.lit(None).cast("array<double>"))
    if len(centroids):
        table = stored(kept.mapInArrow(measure, table.schema), "pivot_distances")
        for _ in range(rounds):
            for k, (count, _, *total) in cluster_sums(table, size, centroids, pivots).items():
                centroids[k] = [x // count for x in total]
    sums = cluster_sums(table, size, centroids, pivots) if len(centroids) else {}
    everything = sum(x[1] for x in sums.values())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, to_pivots in parts(batches, size, len(pivots)):
            best, distance = nearest(vectors, to_pivots, centroids, pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array(best, pa.int32()), pa.array(distance)],
                                             names=[*batch.schema.names[:len(carry)], "cluster", "distance"])

    kinds = table.drop("vector", "to_pivots").withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}).schema
    found = table.mapInArrow(assign, kinds) if len(centroids) else df.sparkSession.createDataFrame([], kinds)
    about = df.sparkSession.createDataFrame(
        [(k, x[1], everything, centroids[k].tolist()) for k, x in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(
        *[F.col(f"carried_{k}").alias(c) for k, c in enumerate(carry)], *RESULTS)

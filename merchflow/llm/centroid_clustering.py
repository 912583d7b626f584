"""Clusters of embedding vectors around centroids, by progressive search.

Vectors and centroids are integers, so distances, sums and ties are exact.  Both go through
the Walsh-Hadamard transform, which keeps distances (times the length) and gathers what
distinguishes smooth vectors in few coefficients.  The search adds up squared coefficient
differences from coarse to fine.  One centroid, the best after the first coefficients, is
measured in full; a centroid whose sum so far is already larger can't win and is left out of
the finer levels.  Those that remain are compared over all coefficients.

Each task reads its vectors once a round, and hands on one row of sums for each cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.staging import staged
from merchflow.session import ship_package

#: Components of a vector: a power of two, as the transform needs.
WIDTH = 64
CLUSTERS = 16
ROUNDS = 3
#: A component x becomes the integer floor(SCALE * x).
SCALE = 64.0
#: Coefficients compared at each level of the search.
LEVELS = (4, 16, WIDTH)
#: Vectors transformed at once, to bound memory.
BLOCK_ROWS = 4096
#: Largest component for which distances times WIDTH fit 64-bit integers; Python's integers do the rest.
_SAFE = 1 << 23
_LARGEST = (1 << 63) - 1


def transformed(rows: np.ndarray) -> np.ndarray:
    """The exact Walsh-Hadamard transform of integer rows, coarse coefficients first."""
    n, width = rows.shape
    out, half = rows, 1
    while half < width:
        pairs = out.reshape(n, width // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return out[:, _coarse_first(width)]


def _coarse_first(width: int) -> np.ndarray:
    """Coefficients by how often their pattern changes sign."""
    index = np.arange(width)
    signs = np.array([[bin(i & j).count("1") % 2 for j in index] for i in index])
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid (ties: the smaller number) and its squared distance."""
    if max(int(abs(rows).max(initial=0)), int(abs(centroids).max(initial=0))) > _SAFE:
        rows, centroids = rows.astype(object), centroids.astype(object)
    points, centres = transformed(rows), transformed(centroids)
    n, k = len(rows), len(centroids)
    first = ((points[:, None, :LEVELS[0]] - centres[None, :, :LEVELS[0]]) ** 2).sum(axis=2)
    likely = np.argmin(first, axis=1)
    bound = ((points - centres[likely]) ** 2).sum(axis=1)
    row, which = np.nonzero(first <= bound[:, None])
    total = first[row, which]
    for low, high in zip(LEVELS, LEVELS[1:]):
        total = total + ((points[row, low:high] - centres[which, low:high]) ** 2).sum(axis=1)
        near = total <= bound[row]
        row, which, total = row[near], which[near], total[near]
    full = np.empty((n, k), dtype=total.dtype)
    full[:] = bound[:, None] + 1
    full[row, which] = total
    best = np.argmin(full, axis=1)
    return best, full[np.arange(n), best] // rows.shape[1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches, each with its vectors as integer rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            scaled = np.floor(SCALE * values).reshape(part.num_rows, WIDTH)
            small = np.abs(scaled).max(initial=0) <= _SAFE
            yield part, scaled.astype(np.int64) if small else np.array([[int(v) for v in r] for r in scaled], object)


def _sums(centroids: list[list[int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors to one row per cluster of the task: how many they are, and their sums as decimal text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres: Any = np.array(centroids)
        count = np.zeros(len(centres), np.int64)
        sums = np.zeros((len(centres), WIDTH), object)
        for _part, rows in _blocks(batches):
            best, _ = nearest(rows, centres)
            for c in np.unique(best):
                mine = rows[best == c]
                count[c] += len(mine)
                sums[c] += mine.sum(axis=0)
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(count[seen]), pa.array([[str(v) for v in r] for r in sums[seen]],
                                                                             pa.list_(pa.string()))],
            ["cluster", "n", "sums"])

    return run


def _assigned(centroids: list[list[int]]):
    """Vectors to (vec_id, cluster, distance)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.array(centroids)
        for part, rows in _blocks(batches):
            best, distance = nearest(rows, centres)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(best.astype(np.int32)),
                 pa.array([min(int(d), _LARGEST) for d in distance] if distance.dtype == object else distance, pa.int64())],
                ["vec_id", "cluster", "distance"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows with WIDTH components, all of them finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") == WIDTH) & finite).select("vec_id", F.col("embedding").alias("vector"))


def _start_order(seed: int) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)


def moved(centroids: list[list[int]], parts: list[tuple[int, int, list[int]]]) -> list[list[int]]:
    """The centroids after a round: the floored mean of a cluster's vectors, in exact integers."""
    out = [list(c) for c in centroids]
    for cluster, n, sums in parts:
        out[cluster] = [s // n for s in sums]
    return out


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Assign every usable row of ``vectors`` (vec_id, embedding) to its nearest centroid.

    The centroids start as the ``clusters`` vectors with the smallest hashes of ``seed`` and
    id, and move to the floored mean of their vectors ``rounds`` times; one without vectors
    stays.  Returns vec_id, cluster, the squared distance, the sum of distances over the cluster
    (cluster_inertia) and over all vectors (inertia), and the final centroid's hash.

    Rows whose embedding is null, has another length or holds nulls or non-finite numbers are
    left out.  Repeated rows each count; a null id is hashed as empty.  With fewer vectors than
    ``clusters`` there are as many centroids as vectors.  Distances and their sums stop at the
    largest long.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    rows = usable(vectors)
    # One row for each centroid comes to Spark's driver, and one for each cluster in every round.
    start = rows.orderBy(_start_order(seed), "vec_id", "vector").limit(clusters).collect()
    centroids = [[int(np.floor(SCALE * x)) for x in r.vector] for r in start]
    if not centroids:
        return rows.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sums(centroids), "cluster int, n long, sums array<string>")
        totals = sums.groupBy("cluster").agg(F.sum("n").alias("n"), *[
            F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(WIDTH)]).collect()
        centroids = moved(centroids, [(r.cluster, r.n, [int(r[f"s{i}"]) for i in range(WIDTH)]) for r in totals])
    kind = rows.schema["vec_id"].dataType.simpleString()
    placed = staged(rows.mapInArrow(_assigned(centroids), f"vec_id {kind}, cluster int, distance long"),
                    "vector-clusters")
    per = {r.cluster: int(r.d) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))
                                                                     .alias("d")).collect()}
    whole = min(sum(per.values()), _LARGEST)
    about = vectors.sparkSession.createDataFrame(
        [(c, min(d, _LARGEST), whole, ",".join(map(str, centroids[c]))) for c, d in per.items()],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and distance, with the cluster's centroid hash and inertia."""
    return cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))

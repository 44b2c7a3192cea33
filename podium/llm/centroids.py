"""Centroid clustering that compares each vector with few centroids.

The distances of a vector to some pivots fix the apex of a simplex over them.
Its Euclidean distance to the apex of a centroid is a lower bound of the
distance of both, and an upper bound if one apex is mirrored at the base.  The
apexes of the vectors are worked out once and stored.  In each round the bounds
leave a few centroids, which are compared exactly with integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.llm.topk import quantised
from podium.session import checkpoint_root
from podium.sources.tables import read_table

CENTROIDS = 40
ROUNDS = 5
PIVOTS = 32
# A pivot that rises less than this share of the widest distance over the others' base adds nothing.
_FLAT = 1e-3
# Relative error of one step of floating-point arithmetic, with room for sums.
_ROUNDING = 1e-14


def squares(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of every integer vector (row) to every point (column)."""
    out = np.zeros((len(vectors), len(points)), np.int64)
    for i, point in enumerate(points):
        gap = vectors - point
        np.einsum("ij,ij->i", gap, gap, out=out[:, i])
    return out


class Simplex:
    """The simplex that some pivots span, in coordinates of its own."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots[:1]
        self.inverse, self.norms = np.zeros((0, 0)), np.zeros(0)
        base = np.zeros((0, 0))
        for i in range(1, len(pivots)):
            corner = self.apexes(pivots[i:i + 1])[0]
            base = np.vstack([np.pad(base, ((0, 0), (0, 1))), corner])
            self.pivots, self.inverse, self.norms = pivots[:i + 1], np.linalg.inv(base.T), (base ** 2).sum(1)
        self.spread = float(np.linalg.norm(self.inverse)) if len(base) else 0.0

    @classmethod
    def over(cls, points: np.ndarray, count: int) -> "Simplex":
        """Over up to ``count`` of the points, each the farthest from the base of those before."""
        chosen = [0]
        while True:
            simplex = cls(points[chosen])
            heights = simplex.apexes(points)[:, -1]
            widest = max(widest, heights.max()) if len(chosen) > 1 else heights.max()
            if len(chosen) == count or heights.max() <= _FLAT * widest:
                return simplex
            chosen.append(int(heights.argmax()))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of every vector: its place over the base, then its height."""
        far = squares(vectors, self.pivots).astype(float)
        place = (far[:, :1] - far[:, 1:] + self.norms) / 2 @ self.inverse
        return np.column_stack([place, np.sqrt(np.maximum(far[:, 0] - (place ** 2).sum(1), 0))])

    def slack(self, apexes: np.ndarray) -> np.ndarray:
        """How far rounding can move each apex."""
        far = (apexes ** 2).sum(1) + self.norms.max(initial=0)
        place = _ROUNDING * far * self.spread
        return place + np.sqrt(_ROUNDING * far + 2 * np.sqrt(far) * place)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of each vector's nearest centroid (ties: the smaller), its squared distance, exact comparisons made."""
    corners = simplex.apexes(centroids)
    slack = simplex.slack(apexes)[:, None] + simplex.slack(corners)
    aside = np.column_stack([((apexes[:, :-1] - corner[:-1]) ** 2).sum(1) for corner in corners])
    least = np.sqrt(aside + (apexes[:, -1:] - corners[:, -1]) ** 2) - slack
    most = np.sqrt(aside + (apexes[:, -1:] + corners[:, -1]) ** 2) + slack
    possible = least <= most.min(1, keepdims=True)
    cluster = np.zeros(len(vectors), np.int32)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for i, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, i])
        found = squares(vectors[rows], centroid[None])[:, 0]
        closer = found < distance[rows]
        cluster[rows[closer]], distance[rows[closer]] = i, found[closer]
    return cluster, distance, int(possible.sum())


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def _moved(stored: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: rounded-down means of their vectors; one without vectors stays."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more column counts the vectors.
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("v"), centroids.shape[1], np.int64)
            cluster, _, _ = nearest(vectors, _matrix(batch.column("apex"), len(simplex.pivots), float), centroids, simplex)
            for i in np.unique(cluster):
                own = vectors[cluster == i]
                sums[i] += np.append(own.sum(0), len(own))
        cells = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    # One row for each component of each centroid reaches the driver.
    found = stored.select("v", "apex").mapInArrow(add, "cell long, total long").groupBy("cell").agg(
        F.sum("total").alias("total")).toArrow()
    sums = np.zeros(centroids.size + len(centroids), np.int64)
    sums[found.column("cell").to_numpy()] = found.column("total").to_numpy()
    sums = sums.reshape(len(centroids), -1)
    return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def cluster_vectors(vectors: DataFrame, width: int, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2,
                    pivots: int = PIVOTS) -> DataFrame:
    """The cluster of every vector after some rounds of moving centroids to the mean of their vectors.

    ``vectors`` has vec_id and v, an array of integers; other columns are ignored, and
    so are rows whose v is null, has a null or is not ``width`` long.  The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``; there are
    fewer if the table has fewer rows with an id.  Rows that repeat an id count
    each.  Components are held within a range in which every squared distance fits a
    long (for 64 components 2**27).

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (the
    distances summed over the cluster and over all; null beyond a long) and
    centroid_sha256, of the final centroid's components joined by commas.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    bound = min(math.isqrt((1 << 62) // max(width, 1)) // 2, (1 << 31) - 1)
    held = F.transform("v", lambda x: F.greatest(F.least(x, F.lit(bound)), F.lit(-bound)).cast("int"))
    usable = vectors.where((F.size("v") == width) & F.forall("v", lambda x: x.isNotNull())).select("vec_id", held.alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.where("vec_id is not null").orderBy(order, "v").limit(centroids).select("v").collect()
    result = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    points = np.array([row.v for row in first], np.int64).reshape(len(first), width)
    simplex = Simplex.over(points, pivots)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("v"), width, np.int64))
            bounds = np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(pa.array(bounds), pa.array(apexes.ravel()))],
                                  ["vec_id", "v", "apex"])

    stored = usable.mapInArrow(project, "vec_id long, v array<int>, apex array<double>").checkpoint()
    for _ in range(rounds):
        points = _moved(stored, points, simplex)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance, _ = nearest(_matrix(batch.column("v"), width, np.int64),
                                           _matrix(batch.column("apex"), len(simplex.pivots), float), points, simplex)
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                  ["vec_id", "cluster", "distance"])

    found = stored.mapInArrow(assign, result).checkpoint()
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()
    inertia = sum(int(row.total) for row in sums)
    as_long = lambda x: x if x < 1 << 63 else None
    figures = [(row.cluster, as_long(int(row.total)), as_long(inertia),
                hashlib.sha256(",".join(map(str, points[row.cluster].tolist())).encode()).hexdigest()) for row in sums]
    figures = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(figures), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings of 64 components in 40 clusters, after five rounds."""
    return cluster_vectors(quantised(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), width=64)

"""k-means in exact integers, sped up by distances to fixed pivots (LAESA).

Every vector's distances to a few pivots are worked out once and stored beside
it.  By the triangle inequality, the distance between a vector and a centroid is
at least the difference between their distances to any pivot.  So in each round
only centroids whose bound stays below the best distance found are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import matrix, usable
from .workspace import stored

#: Components count in these parts.  Beyond LARGEST, squared distances would not fit 64 bits.
PARTS, LARGEST = 1024, 1 << 27
#: Distances to pivots are rounded; a bound must exceed the best distance by this share to rule a centroid out.
ROUNDED = 1e-9


def _distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points."""
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centre (of equal ones the first), its squared distance, and how many distances that took."""
    own = np.sqrt(np.stack([_distance(centres, pivot) for pivot in pivots], axis=1).astype("f8"))
    bound = np.zeros((len(points), len(centres)))
    for k in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, k, None] - own[:, k]), out=bound)
    guess = bound.argmin(axis=1)
    best = np.einsum("ij,ij->i", points - centres[guess], points - centres[guess])
    cluster, compared = guess.copy(), len(points)
    for c in range(len(centres)):
        rows = np.flatnonzero((guess != c) & (bound[:, c] * (1 - ROUNDED) - ROUNDED <= np.sqrt(best.astype("f8"))))
        distance = _distance(points[rows], centres[c])
        closer = (distance < best[rows]) | ((distance == best[rows]) & (c < cluster[rows]))
        best[rows[closer]], cluster[rows[closer]] = distance[closer], c
        compared += len(rows)
    return cluster, best, compared


def k_means(df: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector with ``size`` components.

    Components x count as floor(1024 x).  The first centroids are the ``k``
    vectors whose keys, after the seed, have the smallest SHA-256 digests.  Each
    round assigns every vector to its nearest centroid and moves the centroids
    to the means of their vectors, rounded down; one without vectors stays.  Then
    vectors are assigned once more.  ``distance`` is squared, an inertia is a sum
    of distances, and the digest is that of the centroid's components.

    Vectors that are null, of another length, or with null, non-finite or very
    large components (131,072 or more) take no part.  Repeated rows count each,
    as do rows with a null key, which are first centroids only where too few
    others are left.  With fewer than ``k`` vectors there are fewer clusters;
    an empty table gives no rows.  Other columns are ignored.
    """
    whole = df.where(usable(vector) & (F.size(vector) == size) & F.forall(vector, lambda x: F.abs(x) < LARGEST / PARTS))
    points = whole.select(F.col(key).alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * PARTS).cast("int")).alias("point"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(k).collect()
    centres = pivots = np.array([row.point for row in first], "i8").reshape(-1, size)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column("point")).astype("i8").reshape(-1, size)
            far = np.sqrt(np.stack([_distance(own, pivot) for pivot in pivots], axis=1).astype("f8")) if len(own) else np.empty(0)
            far = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype="i4") * len(pivots), far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, far], names=["vec_id", "point", "to_pivots"])

    if not len(pivots):
        return points.select("vec_id", *[F.lit(0).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))]).limit(0)
    kind = points.schema["vec_id"].dataType.simpleString()
    points = stored(points.mapInArrow(measured, f"vec_id {kind}, point array<int>, to_pivots array<double>"), "points")

    def assigned(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = matrix(batch.column("point")).astype("i8").reshape(-1, size)
        return own, *nearest(own, matrix(batch.column("to_pivots")).reshape(len(own), -1), centres, pivots)[:2]

    def moved(centres: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((len(centres), size), "i8"), np.zeros(len(centres), "i8")
            for batch in batches:
                own, cluster, _ = assigned(batch, centres)
                np.add.at(total, cluster, own)
                count += np.bincount(cluster, minlength=len(centres))
            c, part = np.divmod(np.arange(total.size), size)
            yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(part), pa.array(total.ravel()), pa.array(count[c])], names=["c", "part", "total", "n"])

        found = points.mapInArrow(sums, "c long, part long, total long, n long").groupBy("c", "part").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        centres = centres.copy()
        for row in found.where("n > 0").collect():  # one row for each component of each centroid
            centres[row.c, row.part] = int(row.total) // row.n
        return centres

    for _ in range(rounds):
        centres = moved(centres)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centres)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype("i4")), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    done = stored(points.mapInArrow(last, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.d for row in done.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in centres.tolist()]
    about = done.sparkSession.createDataFrame([(c, d, sum(inertia.values()), digests[c]) for c, d in inertia.items()],
                                              "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return done.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

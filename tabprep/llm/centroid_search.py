"""K-means on whole numbers with a progressive exact search for the nearest centroid.

A Walsh-Hadamard transform turns vectors and centroids into coefficients whose
squared differences add up to the squared distance times the number of
components.  Adding them up in steps, coarse coefficients first, gives a lower bound that
only grows: a centroid whose bound exceeds the full distance of another one can
be left out, and only the few that remain are followed to the last coefficient.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

SIZE = 64
STEPS = (4, 8, 16, 32, SIZE)
ROWS = 4096  # vectors compared at a time
SAFE = 1 << 20  # components up to here cannot overflow 64-bit sums of squares


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of whole-number rows, in order of their number of sign changes."""
    out = vectors
    half = 1
    while half < SIZE:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2).reshape(len(out), SIZE)
        half *= 2
    return out[:, _COARSE_FIRST]


def _sign_changes() -> np.ndarray:
    places = np.arange(SIZE)
    signs = np.array([[bin(a & b).count("1") & 1 for b in places] for a in places])
    return np.argsort(np.abs(np.diff(signs, axis=1)).sum(axis=1), kind="stable")


_COARSE_FIRST = _sign_changes()


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number in a tie, and the squared distance."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > SAFE:
        vectors, centroids = vectors.astype(object), centroids.astype(object)  # unbounded whole numbers
    ours, theirs = transform(vectors), transform(centroids)
    rows = np.arange(len(ours))
    ahead = ours[:, None, : STEPS[0]] - theirs[None, :, : STEPS[0]]
    sums = (ahead * ahead).sum(axis=2)
    # the full distance of the centroid that leads so far is what the others must not exceed
    rest = ours - theirs[np.argmin(sums, axis=1)]
    most = (rest * rest).sum(axis=1)
    row, centroid = np.nonzero(sums <= most[:, None])
    sums = sums[row, centroid]
    for start, end in zip(STEPS, STEPS[1:]):
        apart = ours[row, start:end] - theirs[centroid, start:end]
        sums = sums + (apart * apart).sum(axis=1)
        left = sums <= most[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
    order = np.lexsort((centroid, sums, row)) if sums.dtype != object else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], sums[i], centroid[i])), np.int64)
    first = order[np.searchsorted(row[order], rows)]
    return centroid[first], (sums[first] // SIZE).astype(np.int64)


def _assigned(centroids: np.ndarray):
    """(id, vector) batches to (id, cluster, distance)."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                cluster, distance = nearest(_matrix(part.column("vector")), centroids)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                                 names=["id", "cluster", "distance"])

    return run


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def _summed(centroids: np.ndarray):
    """(vector) batches to one row per partition and cluster: its number of vectors and their sum."""

    def run(batches):
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), SIZE), object)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                vectors = _matrix(batch.column("vector").slice(start, ROWS))
                cluster, _ = nearest(vectors, centroids)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                vectors = vectors if np.abs(vectors).max(initial=0) <= SAFE else vectors.astype(object)
                sums[found] += np.add.reduceat(vectors[order], first, axis=0).astype(object)
                counts += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array([[str(v) for v in sums[i]] for i in used], pa.list_(pa.string()))],
            names=["cluster", "size", "sums"])

    return run


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``(id, vector)`` of the usable rows, each component ``x`` as the whole number ``floor(scale * x)``."""
    values = F.col(vector_col).cast("array<double>")
    usable = (F.size(values) == SIZE) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40, rounds: int = 5,
                    scale: float = 256.0, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Group vectors of 64 components around ``clusters`` centroids.

    The first centroids are the vectors whose SHA-256 of seed and id is smallest.
    ``rounds`` times every vector joins its nearest centroid, which then moves to the
    rounded-down mean of its vectors; one without vectors stays.  All sums are exact,
    so results do not depend on how rows are spread.

    Returns ``(id, cluster, distance)``, with the squared distance of whole-number
    vectors, and the final centroids.  Rows whose vector is null, has another length
    or holds a null or non-finite component are left out.  Equal rows are points of their
    own; with fewer vectors than ``clusters`` there are fewer centroids, and without any
    the result is empty.  A distance that exceeds 64 bits ends the job.
    """
    vectors = stored(whole_vectors(table, id_col, vector_col, scale), "cluster-vectors")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = vectors.orderBy(chance, "id", "vector").limit(clusters).select("vector").collect()  # as many rows as centroids
    centroids = np.array([r["vector"] for r in chosen], np.int64).reshape(-1, SIZE)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        parts = vectors.select("vector").mapInArrow(_summed(centroids), "cluster int, size long, sums array<string>")
        totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(SIZE)]
        for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*totals).alias("sums")).collect():
            centroids[row["cluster"]] = [int(v) // row["size"] for v in row["sums"]]
    return stored(vectors.mapInArrow(_assigned(centroids), "id long, cluster int, distance long"), "cluster-members"), centroids


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """SHA-256 of each centroid's components as comma-joined decimal numbers."""
    return [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

"""k-means over integer vectors by progressive search in the Walsh-Hadamard domain.

The transform keeps squared distances, up to a factor of 64, and sums of vectors. Each squared distance is therefore added up from few
coarse coefficients to all 64, and a centroid leaves the search once another one is certainly nearer. Everything is exact
integer arithmetic, so reruns and other partitions give the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.staging import stored

SIZE = 64
LEVELS = (1, 2, 4, 8, 16, 32, SIZE)
LARGEST = 1 << 20  # integers below it in size keep all sums within 64 bits


def _walsh() -> np.ndarray:
    """The 64 Walsh functions as rows, from no change of sign to most."""
    rows = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 6)
    return rows[np.argsort((np.diff(rows) != 0).sum(1))]


WALSH = _walsh()


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it for transformed vectors; of equally near ones the first."""
    n, k = len(vectors), len(centroids)
    row, other = np.repeat(np.arange(n), k), np.tile(np.arange(k), n)
    found = np.zeros(n * k, np.int64)
    # squared length of what each level leaves out
    left = [np.cumsum((v * v)[:, ::-1], axis=1)[:, ::-1] for v in (vectors, centroids)]
    done = 0
    for upto in LEVELS:
        apart = vectors[row, done:upto] - centroids[other, done:upto]
        found += np.einsum("ij,ij->i", apart, apart)
        done = upto
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        # the missing part of a squared distance is at most twice the squared lengths of both missing parts
        most = found if upto == SIZE else found + 2 * (left[0][row, upto] + left[1][other, upto])
        stays = found <= np.repeat(np.minimum.reduceat(most, starts), np.diff(np.r_[starts, len(row)]))
        row, other, found = row[stays], other[stays], found[stays]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    return other[first], found[first] // SIZE


def _transformed(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, summed distance and summed transformed vectors of each cluster, as Python integers."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), SIZE + 2), np.int64)
        for batch in batches:
            if batch.num_rows:
                own = _transformed(batch)
                cluster, distance = nearest_centroids(own, centroids)
                np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance, own]))
        place = np.indices(sums.shape).reshape(2, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place[0]), pa.array(place[1]), pa.array(sums.ravel())], ["cluster", "place", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster int, place int, total long")
    out = np.zeros((len(centroids), SIZE + 2), object)
    for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
        out[r["cluster"], r["place"]] = r["total"]
    return out[:, 0], out[:, 1], out[:, 2:]


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of averaging.

    Components become ``floor(scale * x)``. Vectors that are null, not 64 long or hold a null or non-finite component
    take no part; components whose integer is 2**20 or more in size are an error. The vectors with the smallest SHA-256 of
    ``seed:key`` are the first centroids (all, if there are fewer; those without a key never), centroids without vectors
    stay, and repeated rows count each time. Returns ``key``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(_transformed(batch) * scale)
            if (np.abs(whole) >= LARGEST).any():
                raise ValueError(f"components must stay below {LARGEST // scale} in size")
            # sums below 2**53 are exact in doubles
            out = pa.array((whole @ WALSH.T.astype(float)).astype(np.int64).ravel())
            offsets = pa.array(np.arange(0, len(out) + 1, SIZE, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, out)], ["key", "vector"])

    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    schema = rows.schema["key"].dataType.simpleString()
    kept = stored(rows.where((F.size("vector") == SIZE) & finite).mapInArrow(transform, f"key {schema}, vector array<long>"), "clusters")

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.where("key is not null").orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, SIZE)
    for _ in range(rounds if len(centroids) else 0):
        n, _, sums = _totals(kept, centroids)
        # back from the transform: its rows are orthogonal
        means = [((total @ WALSH) // SIZE // count).astype(np.int64) @ WALSH.T if count else old for count, total, old in zip(n, sums, centroids)]
        if np.array_equal(means, centroids):
            break
        centroids = np.array(means, np.int64)

    inertia = _totals(kept, centroids)[1].tolist() if len(centroids) else []
    names = [sha256(",".join(map(str, (c @ WALSH // SIZE).tolist())).encode()).hexdigest() for c in centroids]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digests = np.array(inertia, np.int64), np.array(names, object)
        for batch in batches:
            if batch.num_rows and names:
                cluster, distance = nearest_centroids(_transformed(batch), centroids)
                columns = [cluster.astype(np.int32), distance, own[cluster], np.full(len(cluster), own.sum()), digests[cluster]]
                yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, columns)], ["key", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    found = kept.mapInArrow(assign, f"key {schema}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("key", key)

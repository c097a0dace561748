"""k-means over vectors of whole numbers, with exact sums and a threshold search for the nearest centroid.

For each dimension the centroids lie in a sorted list.  A vector walks all lists
outward from its own value; the centroids that it meets get their exact
distance.  The gaps that the walks have reached bound the distance of every
centroid not met yet, so the search ends once their squares add up to more than
the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import stored
from orchard.sources.tables import read_table

#: Vectors that are searched together.
BLOCK = 4096
FAR = np.iinfo(np.int64).max


class Nearest:
    """Nearest centroids, by squared distance; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.lists = np.take_along_axis(centroids, self.order, axis=0)

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each vector's nearest centroid."""
        k, dims = self.centroids.shape
        every = np.arange(dims)
        number, distance = np.full(len(vectors), k), np.full(len(vectors), FAR)
        met = np.zeros((len(vectors), k), bool)
        active = np.arange(len(vectors))
        up = np.stack([np.searchsorted(self.lists[:, d], vectors[:, d]) for d in every], axis=1)
        down = up - 1
        while len(active):
            x = vectors[active]
            above = np.where(up < k, self.lists[np.minimum(up, k - 1), every] - x, FAR)
            below = np.where(down >= 0, x - self.lists[np.maximum(down, 0), every], FAR)
            rise = above < below
            new = np.zeros((len(active), k), bool)
            new[np.arange(len(active))[:, None], self.order[np.where(rise, np.minimum(up, k - 1), np.maximum(down, 0)), every]] = True
            new &= ~met[active]
            met[active] |= new
            for c in np.flatnonzero(new.any(axis=0)):
                rows = active[new[:, c]]
                exact = ((vectors[rows] - self.centroids[c]) ** 2).sum(axis=1)
                better = (exact < distance[rows]) | (exact == distance[rows]) & (c < number[rows])
                number[rows[better]], distance[rows[better]] = c, exact[better]
            gaps = np.minimum(above, below)
            up, down = up + rise, down - ~rise
            going = ~met[active].all(axis=1)
            going[going] = (gaps[going] ** 2).sum(axis=1) <= distance[active[going]]
            active, up, down = active[going], up[going], down[going]
        return number, distance


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for k in range(0, len(batch), BLOCK):
            rows = batch.slice(k, BLOCK)
            yield rows, rows["vector"].flatten().to_numpy().reshape(len(rows), -1)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance) of every row (id, vector): its nearest centroid and their squared distance."""
    nearest = Nearest(centroids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches):
            number, distance = nearest.search(block)
            yield pa.record_batch([rows["id"], pa.array(number, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    return vectors.mapInArrow(search, "id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; one without vectors stays.

    Tasks add up their vectors first, so only one row per task and centroid is shuffled.
    """
    nearest = Nearest(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, block in _blocks(batches):
            number, _ = nearest.search(block)
            counts += np.bincount(number, minlength=len(counts))
            for c in np.unique(number):
                sums[c] += block[number == c].sum(axis=0)
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = vectors.mapInArrow(add, "cluster long, n long, sums array<long>")
    total = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(F.sum("part"), F.sum("n"))
    out = centroids.copy()
    for cluster, place, value, n in total.collect():  # one number per centroid and dimension
        out[cluster, place] = value // n
    return out


def whole_vectors(table: DataFrame, dims: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the rows whose vector has `dims` finite components, each turned into floor(scale * x).

    Null vectors and those of another length, or with a null, NaN or infinite
    component, are left out.  Components of 2^28 or more after scaling raise an
    error, as their squared distances would not fit 64 bits.
    """
    values = F.col(vector_col)
    kept = table.where((F.size(values) == dims) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    number = F.transform(values, lambda x: F.floor(x.cast("double") * scale))
    checked = F.when(F.forall(number, lambda x: F.abs(x) < 1 << 28), number).otherwise(F.raise_error(F.lit("component too large")).cast("array<long>"))
    return kept.select(F.col(id_col).cast("long").alias("id"), checked.alias("vector"))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster rows (id, vector) around `k` centroids: (id, cluster, distance), and the final centroids.

    The first centroids are the vectors whose ids hash lowest with the seed; a
    table with fewer rows has as many centroids as rows.  Each round assigns all
    vectors to the nearest centroid (the smaller number on ties) and moves the
    centroids to the means, rounded down.  Repeated rows count each time.
    """
    vectors = stored(vectors, "whole-vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(lot, "vector").limit(k).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64)
    if not first:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return stored(assign(vectors, centroids), "clusters"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 8 clusters, with each cluster's and the whole inertia and a digest of the centroid."""
    found, centroids = cluster_vectors(whole_vectors(read_table(spark, folder, "embeddings"), dims=64, scale=1024), k=8, rounds=10, seed=3)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    clusters = spark.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), ",".join(map(str, centroids[c].tolist()))) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, components string",
    )
    return found.join(F.broadcast(clusters), "cluster").select(  # one row per cluster
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )

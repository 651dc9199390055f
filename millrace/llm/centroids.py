"""K-means over whole-number vectors with tables of squared differences.

A component takes few values, so its squared difference to a centroid is looked
up instead of worked out: every round tabulates it for each dimension, each
value that occurs and each centroid. A distance is the sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.vectors import matrix, stored, sum_arrays, whole_vectors


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid.

    The tables cover the values in ``vectors``, so their size is bounded by it.
    """
    total = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for column, places in zip(vectors.T, centroids.T, strict=True):
        values, where = np.unique(column, return_inverse=True)
        table = (values[:, None].astype(np.int64) - places) ** 2
        total += table[where]
    return total


def _sums_by_cluster(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Per centroid, the sum and (last) the number of the vectors nearest to it."""
    nearest = squared_distances(vectors, centroids).argmin(axis=1)
    return np.array([np.r_[mine.sum(axis=0, dtype=np.int64), len(mine)]
                     for c in range(len(centroids)) for mine in [vectors[nearest == c]]])


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    length: int = 64, seed: int = 1) -> DataFrame:
    """Group the rows of ``rows`` (``vec_id``, ``embedding``) around centroids.

    Vectors become whole numbers, floor(``scale`` * x), and those that are null,
    of another ``length`` or hold null or non-finite components are left out.
    Centroids start as the vectors whose ``seed:vec_id`` has the smallest
    SHA-256. Each round moves every centroid to the rounded-down mean of the
    vectors nearest to it, ties going to the smaller number; a centroid without
    vectors stays.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` of the final centroid. Repeated rows count each time.
    Rows without a ``vec_id`` are grouped, but start a centroid only where
    others are too few. Fewer vectors than ``clusters`` give as many centroids
    as there are; no rows give no rows, and other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = stored(whole_vectors(rows, scale, length)
                     .select(F.col("vec_id").cast("long").alias("vec_id"), "v"), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([r.v for r in first], dtype=np.int64).reshape(-1, length)
    for _ in range(rounds if first else 0):
        sums = sum_arrays(vectors.select("v"), lambda batch, at=centroids: _sums_by_cluster(
            matrix(batch.column("v")), at)).reshape(-1, length + 1)
        count = sums[:, -1:]
        centroids = np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far = squared_distances(matrix(batch.column("v")), centroids)
            yield pa.record_batch(
                [batch.column("vec_id"), pa.array(far.argmin(axis=1).astype(np.int32)),
                 pa.array(far.min(axis=1))], names=["vec_id", "cluster", "distance"])

    placed = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"),
                    "clustered")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, total, sum(inertia.values()),
              sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
             for c, total in inertia.items()]
    # One row for each cluster.
    return placed.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")),
        "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                          "centroid_sha256")

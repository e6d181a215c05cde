"""Centroid clustering of vectors with a distance matrix that is kept up to date.

Every vector is stored with its exact dot product with each centroid. When the
centroids move, only the components that changed are multiplied and added;
distances follow from the dot products and the lengths alone. Vectors stay where
they are from round to round: only one row of sums per task and cluster is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import WrittenTable, read_table
from daybook.llm.whole_vectors import is_finite, to_lists, to_matrix, whole_components

STATE = "point array<int>, dots array<long>, cluster int, distance long, n long, sums array<long>"


def update_dots(dots: np.ndarray, points: np.ndarray, change: np.ndarray) -> None:
    """Bring the dot products up to date after the centroids moved by ``change``."""
    for cluster in np.flatnonzero(change.any(axis=1)):
        moved = np.flatnonzero(change[cluster])
        dots[:, cluster] += points[:, moved] @ change[cluster, moved]


def _assign(centroids: np.ndarray, change: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign every vector to its nearest centroid; the last rows of a task are its sums per cluster."""
    n_clusters, width = centroids.shape
    lengths = (centroids**2).sum(axis=1)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, key_type = np.zeros((n_clusters, width + 2), np.int64), None
        for batch in batches:
            key_type = batch.schema.field("key").type
            if not batch.num_rows:
                continue
            points = to_matrix(batch["point"], width)
            dots = to_matrix(batch["dots"], n_clusters)
            update_dots(dots, points, change)
            beyond = lengths - 2 * dots  # the squared distances less the vector's own squared length
            cluster = beyond.argmin(axis=1)
            distance = beyond[np.arange(len(points)), cluster] + (points**2).sum(axis=1)
            rows = np.column_stack([np.ones(len(points), np.int64), distance, points])
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(rows[order], first)
            none = pa.nulls(len(points))
            columns = [batch["key"], batch["point"], to_lists(dots, pa.int64()), cluster.astype(np.int32), distance]
            yield _state(key_type, [*columns, none, none])
        found = np.flatnonzero(sums[:, 0])
        if len(found):
            none = pa.nulls(len(found))
            yield _state(
                key_type,
                [none, none, none, found.astype(np.int32), sums[found, 1], sums[found, 0], to_lists(sums[found, 2:], pa.int64())],
            )

    return assigned


def _state(key_type: pa.DataType, columns: list) -> pa.RecordBatch:
    lists, wide = pa.list_(pa.int64()), pa.int64()
    kinds = [key_type, pa.list_(pa.int32()), lists, pa.int32(), wide, wide, lists]
    names = ["key", "point", "dots", "cluster", "distance", "n", "sums"]
    arrays = [c.cast(kind) if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    width: int = 64,
    n_clusters: int = 40,
    n_rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Nearest of ``n_clusters`` centroids for every vector, after ``n_rounds`` of moving them.

    Components are turned into whole numbers, ``floor(scale * x)``. The first centroids are the
    vectors with the smallest SHA-256 of ``seed:key``. A round assigns every vector to the nearest
    centroid (squared Euclidean distance, ties to the smaller number), then moves each centroid to
    the floor of its vectors' mean; one without vectors stays. A last assignment follows.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    added up over the cluster and over all vectors) and ``centroid_sha256``. Vectors that are null,
    have another length or hold a null or non-finite component have no row. Repeated keys and vectors
    count one by one. Fewer vectors than clusters give fewer clusters; none give an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.where((F.size(vector) == width) & is_finite(F.col(vector))).select(
        F.col(key).alias("key"), whole_components(F.col(vector), scale).alias("point")
    )
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chosen = usable.orderBy(hashed, "point").limit(n_clusters).collect()
    key_type = vectors.schema[key].dataType.simpleString()
    if not chosen:
        return spark.createDataFrame(
            [], f"`{key}` {key_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = np.array([row.point for row in chosen], np.int64)
    change = centroids  # all dot products start at zero, as with centroids at the origin
    none = F.array_repeat(F.lit(0).cast("long"), len(chosen))
    rows, written = usable.withColumn("dots", none), None
    for step in range(n_rounds + 1):
        assigned = rows.mapInArrow(_assign(centroids, change), f"key {key_type}, {STATE}")
        earlier, written = written, WrittenTable(assigned)
        if earlier:
            earlier.delete()
        rows = written.read().where("n is null").select("key", "point", "dots")
        # One row per task and cluster comes in, one per cluster goes on to the driver.
        totals = (
            written.read()
            .where("n is not null")
            .groupBy("cluster")
            .agg(*(F.sum(c).alias(c) for c in ("n", "distance")), F.array(*(F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width))).alias("sums"))
            .collect()
        )
        if step < n_rounds:
            moved = centroids.copy()
            for total in totals:
                moved[total.cluster] = [int(component) // total.n for component in total.sums]
            centroids, change = moved, moved - centroids
            if not change.any():  # no later round can change anything
                break
    inertia = {total.cluster: total.distance for total in totals}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    described = spark.createDataFrame(
        [(number, found, sum(inertia.values()), digests[number]) for number, found in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    placed = written.read().where("n is null").select(F.col("key").alias(key), "cluster", "distance")
    return placed.join(F.broadcast(described), "cluster").select(key, "cluster", "distance", *described.columns[1:])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding with 64 usable components, with the distances added up."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))

"""Grouping vectors around centroids, with few distances computed.

Each vector remembers its centroid and a lower bound on the distance to every other one.
After the centroids have moved, a vector that is nearer to its own than the bound allows any
other to be stays where it is; only the rest are compared with all centroids.

The bound is loosened by less than the distance that a centroid moved.  All vectors of a
cluster lie in a sphere around its old centre.  Seen from where the other centroid stood, the
sphere fills a cone, and in the plane through both centres and the direction of the move the
centroid can come nearer to a vector by at most the move times the cosine of the smallest
angle between the direction and the cone.  One that moves away comes no nearer.

Vectors are integers on a grid, so distances, sums and ties are exact, and the result doesn't
depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm.tables import keep, read_table

DIMENSION = 64
CLUSTERS = 16
ROUNDS = 3
GRID = 64
"""Grid steps for each unit of a component."""

FARTHEST = 1 << 27
"""Components are held within this many steps of 0, so that squared distances fit a long."""

STATE = "id {id}, point array<int>, cluster int, distance bigint, others double"


def on_grid(vector: Column) -> Column:
    """The components rounded down to the grid, as integers."""
    limit = F.lit(FARTHEST).cast("bigint")
    return F.transform(vector, lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * GRID))).cast("int"))


def usable(vector: Column, dimension: int) -> Column:
    """Whether a vector has the right size and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite, F.lit(False))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """From each point to each centroid, exactly."""
    out = np.empty((len(points), len(centroids)), np.int64)
    for k, centroid in enumerate(centroids):
        step = points - centroid
        out[:, k] = np.einsum("ij,ij->i", step, step)
    return out


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer to any of its vectors another centroid can have come.
    ``radii`` bound the distances of the clusters' vectors from their ``old`` centroids."""
    moves = (new - old).astype(float)
    length = np.sqrt((moves**2).sum(1))
    out = np.full(len(old), -np.inf)
    for i, centre in enumerate(old):
        toward = (centre - old).astype(float)
        far = np.sqrt((toward**2).sum(1))
        with np.errstate(all="ignore"):
            cosine = np.clip((toward * moves).sum(1) / (far * length), -1, 1)
            sine_of_cone = radii[i] / far
            cone, angle = np.arcsin(np.minimum(sine_of_cone, 1)), np.arccos(cosine)
            nearest = np.where((sine_of_cone < 1) & (angle > cone), np.cos(angle - cone), 1.0)
        nearer = np.where(length > 0, length * np.minimum(nearest + 1e-6, 1), 0)  # room for rounding
        out[i] = np.delete(nearer, i).max(initial=-np.inf)
    return out


def assigner(centroids: np.ndarray, loose: np.ndarray | None) -> Callable:
    """A function for ``mapInArrow`` that moves each point to its nearest centroid, the first
    of equally near ones.  Without ``loose`` nothing is known of the points yet."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("point").flatten().to_numpy(zero_copy_only=False)
            points = points.astype(np.int64).reshape(-1, centroids.shape[1])
            n = len(points)
            cluster, distance, others = np.zeros(n, np.int32), np.zeros(n, np.int64), np.zeros(n)
            unsure = np.ones(n, bool)
            if loose is not None:
                cluster = batch.column("cluster").to_numpy().copy()
                step = points - centroids[cluster]
                distance = np.einsum("ij,ij->i", step, step)
                others = batch.column("others").to_numpy() - loose[cluster]
                unsure = ~(np.sqrt(distance) * (1 + 1e-9) < others)
            every = squared_distances(points[unsure], centroids)
            cluster[unsure] = every.argmin(1)
            every.sort(1)
            distance[unsure] = every[:, 0]
            others[unsure] = np.sqrt(every[:, 1]) if len(centroids) > 1 else np.inf
            columns = [pa.array(cluster), pa.array(distance), pa.array(others)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("point"), *columns], ["id", "point", "cluster", "distance", "others"]
            )

    return assign


def first_centroids(points: DataFrame, dimension: int, clusters: int, seed: int) -> np.ndarray:
    """The points whose ids have the smallest hashes."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = points.select(drawn.alias("drawn"), "point").orderBy("drawn", "point").limit(clusters).collect()
    return np.array([r["point"] for r in rows], np.int64).reshape(-1, dimension)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimension: int = DIMENSION,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """Assigns every vector to one of ``clusters`` centroids.  Returns one row per vector (its
    id, ``cluster`` and squared ``distance`` on the grid) and the centroids.

    In each round a centroid becomes the mean of its vectors, rounded down; one without
    vectors stays.  NULL vectors, vectors of another size and vectors with a NULL or infinite
    component are left out.  Ids may be NULL or repeated: each row is assigned.  Fewer vectors
    than ``clusters`` give as many centroids as there are vectors, and an empty table none.
    Only the centroids and the sums of each cluster pass through the driver.
    """
    points = vectors.where(usable(F.col(vector_col), dimension))
    points = keep(points.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col)).alias("point")), "points")
    schema = STATE.format(id=points.schema["id"].dataType.simpleString())
    centroids = first_centroids(points, dimension, clusters, seed)
    if not len(centroids):
        empty = points.selectExpr("id", "0 as cluster", "0L as distance")
        return empty.withColumnRenamed("id", id_col), centroids
    assigned = keep(points.mapInArrow(assigner(centroids, None), schema), "assigned")
    for _ in range(rounds):
        sums = [F.sum(F.get("point", F.lit(i))) for i in range(dimension)]
        found = assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"), F.array(*sums).alias("sums"))
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for r in found.collect():
            moved[r["cluster"]] = [total // r["n"] for total in r["sums"]]
            radii[r["cluster"]] = np.sqrt(r["far"]) * (1 + 1e-9)
        assigned = keep(assigned.mapInArrow(assigner(moved, loosening(centroids, moved, radii)), schema), "assigned")
        centroids = moved
    return assigned.select(F.col("id").alias(id_col), "cluster", "distance"), centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clusters of all embeddings, with the sum of squared distances in each cluster and
    in all, and a digest of each vector's centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [
        (k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for k, c in enumerate(centroids.tolist())
        if k in inertia
    ]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return assigned.join(F.broadcast(about), "cluster").select(*columns)

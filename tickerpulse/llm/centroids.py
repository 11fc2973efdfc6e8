"""Cluster vectors around centroids, skipping most distances by rotated bounds.

Vectors become whole numbers, so that every sum and distance is exact and the result does
not depend on partitioning. A rotation onto the leading principal axes of all vectors is
fitted once. Each vector is stored with its first rotated coordinates and the length of
what they leave out. For a centroid described alike, the squared distance between the
coordinates plus the squared difference of the remaining lengths is never more than the
true squared distance. So a vector is compared in full only with the centroids whose
bound does not exceed its distance to the most promising one.

Each task sends one sum per centroid and coordinate; only the centroids reach the driver.

Vectors that are null, of another length, or hold a null, NaN or infinite component are
left out. Scaled components beyond ``LARGEST`` count as that, which keeps sums and distances
in 64 bits. Odd rows: null ids come last in the order that picks the first centroids, and
equal ids are ordered by their vectors; repeated rows are clustered alike; with fewer vectors than
centroids there are fewer centroids; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.rows import read_table, stored

COMPONENTS = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
AXES = 12
LARGEST = 1 << 27
SLACK = 1e-7


def whole_numbers(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """The usable vectors as (id, v): whole components, rounded down after scaling."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    scaled = F.transform("x", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    return rows.filter((F.size("x") == components) & finite).select("id", scaled.alias("v"))


def principal_axes(rows: DataFrame, components: int = COMPONENTS, axes: int = AXES) -> np.ndarray:
    """The leading principal axes of all vectors as columns; any axes give right bounds, so
    one vector alone takes the given ones."""
    if len(rows.take(2)) < 2:
        return np.eye(components)[:, :axes]
    return PCA(k=min(axes, components), inputCol="x", outputCol="y").fit(rows.select(array_to_vector("v").alias("x"))).pc.toArray()


def rotated(v: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leading coordinates of each vector and the length of the rest."""
    lead = v @ axes
    return lead, np.sqrt(np.maximum((v.astype(float) ** 2).sum(axis=1) - (lead**2).sum(axis=1), 0))


def with_coordinates(rows: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add to (id, v) the columns lead and rest."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            lead, rest = rotated(matrix(batch["v"]), axes)
            lead = pa.FixedSizeListArray.from_arrays(pa.array(lead.ravel()), lead.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], lead, pa.array(rest)], ["id", "v", "lead", "rest"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(add, f"id {kind}, v array<long>, lead array<double>, rest double")


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b for b in batches if b.num_rows)


def nearest(v: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equally near ones) and the squared distance."""
    c_lead, c_rest = rotated(centroids, axes)
    bound = ((lead[:, None] - c_lead) ** 2).sum(axis=2) + (rest[:, None] - c_rest) ** 2
    # what rounding may add to a bound grows with the lengths of both vectors
    sizes = (lead**2).sum(axis=1)[:, None] + rest[:, None] ** 2 + (c_lead**2).sum(axis=1) + c_rest**2
    bound -= SLACK * sizes + SLACK
    best = bound.argmin(axis=1)
    distance = ((v - centroids[best]) ** 2).sum(axis=1)
    for c in range(len(centroids)):
        near = np.flatnonzero((bound[:, c] <= distance) & (best != c))
        exact = ((v[near] - centroids[c]) ** 2).sum(axis=1)
        closer = (exact < distance[near]) | ((exact == distance[near]) & (c < best[near]))
        best[near[closer]], distance[near[closer]] = c, exact[closer]
    return best, distance


def moved(rows: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids after one round: the means of their vectors, rounded down."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in filled(batches):
            v = matrix(batch["v"])
            cluster, _ = nearest(v, matrix(batch["lead"]), batch["rest"].to_numpy(), centroids, axes)
            counts += np.bincount(cluster, minlength=len(centroids))
            for c in np.unique(cluster):
                sums[c] += v[cluster == c].sum(axis=0)
        held = np.flatnonzero(counts)
        columns = [pa.array(held), pa.array(counts[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "total"])

    parts = rows.select("v", "lead", "rest").mapInArrow(add_up, "cluster long, n long, total array<long>")
    by_place = parts.select("cluster", "n", F.posexplode("total").alias("place", "part"))
    sums = by_place.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    centroids = centroids.copy()
    for r in sums.collect():  # one row per centroid and component
        centroids[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return centroids


def first_centroids(rows: DataFrame, count: int = CENTROIDS, seed: int = 1) -> np.ndarray:
    """So many vectors, picked by a hash of the seed and their ids."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    picked = rows.orderBy(order.asc_nulls_last(), "v").select("v").limit(count).collect()
    return np.array([r["v"] for r in picked], np.int64)


def clustered(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = COMPONENTS,
    scale: int = SCALE,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """The assignments (vec_id, cluster, distance) after all rounds, and the centroids."""
    rows = whole_numbers(vectors, id_col, vector_col, components, scale)
    centroids = first_centroids(rows, count, seed)
    if not len(centroids):
        return rows.select(F.col("id").alias("vec_id"), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    axes = principal_axes(rows, components)
    rows = stored(with_coordinates(rows, axes), "rotated_vectors")
    for _ in range(rounds):
        centroids = moved(rows, centroids, axes)
    final = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            cluster, distance = nearest(matrix(batch["v"]), matrix(batch["lead"]), batch["rest"].to_numpy(), final, axes)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all embeddings, with the spread of each cluster and of all."""
    found, centroids = clustered(read_table(spark, sf_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row per centroid

    def own(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    return found.select(
        "vec_id",
        "cluster",
        "distance",
        own([spread.get(c, 0) for c in range(len(digests))] or [0]).cast("long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        own(digests or [""]).alias("centroid_sha256"),
    )

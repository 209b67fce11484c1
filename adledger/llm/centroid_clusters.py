"""Centroid clustering that carries exact dot products from round to round.

Every vector keeps its dot product with each centroid.  When centroids move, the products
change by the vector's components times the steps of the centroid, so only components in
which a centroid moved are multiplied.  Squared distances follow from the products and are
exact whole numbers.  A round writes its products to shared files and drops those of the
round before; a lost executor therefore costs one round at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.texts import discard
from adledger.llm.vectors import DIMENSIONS, integer_vectors, lists, matrix, numbers_sha256
from adledger.session import new_run_folder
from adledger.sources.landing import read_table

CLUSTERS = 8
ROUNDS = 10
SEED = 3
STATE = "vec_id bigint, vector array<bigint>, dots array<bigint>, cluster int, distance bigint"


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose SHA-256 of ``<seed>:<vec_id>`` is smallest, in that order.

    Ties go to the smaller vector; rows without vec_id come last.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    picked = vectors.orderBy(key.asc_nulls_last(), "vector").limit(clusters).collect()
    rows = np.array([row.vector for row in picked], np.int64)
    return rows.reshape(len(picked), rows.shape[-1])


def moved(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """``state`` after its centroids went from ``old`` to ``new``, with the nearest one each."""
    steps, lengths = new - old, (new * new).sum(1)
    changed = [np.flatnonzero(step) for step in steps]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1), new.shape[1])
            dots = matrix(batch.column(2), len(new)).copy()
            for number, parts in enumerate(changed):
                if len(parts):
                    dots[:, number] += x[:, parts] @ steps[number, parts]
            distances = (x * x).sum(1)[:, None] - 2 * dots + lengths
            nearest = distances.argmin(1)  # the first of equally near ones
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    lists(dots, batch.schema.field(2).type),
                    pa.array(nearest, pa.int32()),
                    pa.array(distances[np.arange(len(x)), nearest]),
                ],
                names=["vec_id", "vector", "dots", "cluster", "distance"],
            )

    return state.select("vec_id", "vector", "dots").mapInArrow(run, STATE)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean vector; a centroid without vectors stays."""
    sums = [F.sum(F.col("vector")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    found = state.groupBy("cluster").agg(F.count("*"), *sums).collect()
    new = centroids.copy()
    for cluster, count, *totals in found:
        new[cluster] = [int(total) // count for total in totals]
    return new


def clustered(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, vector, dots, cluster, distance) of every row, and the final centroids.

    ``vectors`` has vec_id and ``vector``.  Repeated rows count each time.  With fewer rows
    than ``clusters`` there are as many centroids as rows; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, clusters, seed)
    none = F.array_repeat(F.lit(0).cast("bigint"), len(centroids))
    state, folder = vectors.select("vec_id", "vector", none.alias("dots")), None
    old = np.zeros_like(centroids)
    for left in reversed(range(rounds + 1)):
        path = new_run_folder(spark, "centroids")
        moved(state, old, centroids).write.parquet(path)
        if folder:
            discard(spark, folder)
        state, folder = spark.read.schema(STATE).parquet(path), path
        old, centroids = centroids, means(state, centroids) if left else centroids
        if np.array_equal(old, centroids):
            break  # every later round would repeat this one
    return state, centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable vector of ``embeddings``, with the inertia of its cluster."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = integer_vectors(embeddings, "vec_id", dimensions=DIMENSIONS)
    state, centroids = clustered(vectors)
    hashes = [(i, numbers_sha256(c.tolist())) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per centroid.
    summary = inertia.join(named, "cluster").join(total)
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

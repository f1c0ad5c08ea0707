"""Clustering around centroids with zone maps over a space-filling curve.

Vectors are put in the order of a Hilbert curve, so that similar ones lie together, and packed into blocks that know
the smallest and largest value of every component. For each block, these bounds rule out most centroids at once; its
vectors are compared exactly with the rest. A block with one centroid left needs no comparison at all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.curve import hilbert_keys
from tablework.llm.topk import _product
from tablework.session import run_dir, ship_package

BLOCK_ROWS = 256
CURVE_AXES = 8
CURVE_BITS = 7


def _curve_keys(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Keys by the products with the first centroids, which tell the clusters apart better than single components."""
    axes = centroids[:CURVE_AXES].astype(float)
    along = vectors.astype(float) @ axes.T / np.maximum((axes**2).sum(1), 1)
    cells = np.clip((along + 2) / 4 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_keys(cells.astype(np.int64), CURVE_BITS)


def candidate_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to a vector in the box from ``low`` to ``high``.

    How much farther one centroid is than another is linear in the vector, so its least value lies in a corner of the
    box. A centroid is ruled out where even there it is farther than the one nearest to the middle.
    """
    norms = (centroids**2).sum(1)
    best = np.argmin(norms - centroids @ (low + high))
    slope = 2 * (centroids[best] - centroids)
    least = np.minimum(slope * low, slope * high).sum(1) + norms - norms[best]
    return np.flatnonzero(least <= 0)


def assign_block(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest centroid of every vector, ties to the smaller number, and how many centroids were compared."""
    near = candidate_centroids(low, high, centroids)
    if len(near) == 1:
        return np.full(len(vectors), near[0]), 0
    some = centroids[near]
    return near[np.argmin((some**2).sum(1) - 2 * _product(vectors, some), axis=1)], len(near)


def _rows(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(vectors: DataFrame, centroids: np.ndarray, folder: str) -> DataFrame:
    """The vectors in blocks along the curve, with each component's bounds, written to ``folder``."""
    width = centroids.shape[1]
    key = F.arrow_udf(lambda v: pa.array(_curve_keys(_rows(v, width), centroids)), "long")("vector")

    def pack(batches):
        for batch in batches:
            rows = _rows(batch["vector"], width)
            starts = np.arange(0, len(rows), BLOCK_ROWS)
            if not len(starts):
                continue
            ends = np.append(starts, len(rows)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(ends), batch["id"]),
                pa.ListArray.from_arrays(pa.array(ends * width), pa.array(rows.ravel())),
                pa.array(list(np.minimum.reduceat(rows, starts))), pa.array(list(np.maximum.reduceat(rows, starts))),
            ], ["ids", "vectors", "low", "high"])

    ordered = vectors.withColumn("key", key).repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    packed = ordered.select("id", "vector").mapInArrow(pack, "ids array<long>, vectors array<long>, low array<long>, high array<long>")
    packed.write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _read(batch: pa.RecordBatch):
    """Ids, vectors and bounds of each block in a batch."""
    for i in range(len(batch)):
        ids, vectors, low, high = (batch[name][i].values for name in ("ids", "vectors", "low", "high"))
        yield ids, vectors.to_numpy().reshape(len(ids), -1), low.to_numpy(), high.to_numpy()


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the rounded-down mean of their vectors; those without vectors stay."""
    k, width = centroids.shape

    def add(batches):
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, vectors, low, high in _read(batch):
                nearest, _ = assign_block(vectors, low, high, centroids)
                np.add.at(sums, nearest, vectors)
                counts += np.bincount(nearest, minlength=k)
        at = np.flatnonzero(np.repeat(counts, width))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at]), pa.array(np.repeat(counts, width)[at])], ["at", "total", "n"])

    # one row for each component of each centroid
    totals = blocks.mapInArrow(add, "at long, total long, n long").groupBy("at").agg(F.sum("total"), F.sum("n")).collect()
    moved = centroids.copy()
    for at, total, n in totals:
        moved[divmod(at, width)] = total // n
    return moved


def cluster(vectors: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and ``distance`` (squared) of every vector, and the centroids after all rounds.

    ``vectors`` has ``id`` and ``vector`` (integers); those that are null, hold a null or aren't as long as the
    centroids take no part, nor do rows without an id. In each round all vectors go to the nearest centroid, ties to
    the smaller number, and every centroid with vectors moves to the rounded-down mean of them. Repeated rows count as
    often as they occur.
    Sums of the components and squared distances must fit into 64 bits.
    """
    spark, (k, width) = vectors.sparkSession, centroids.shape
    ship_package(spark)
    whole = vectors.select("id", F.col("vector").cast("array<long>").alias("vector")).where(
        f"id is not null and size(vector) = {width} and forall(vector, x -> x is not null)")
    blocks = _blocks(whole, centroids, f"{run_dir(spark, 'clusters')}/blocks")
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches, centroids=centroids):
        for batch in batches:
            for ids, vectors, low, high in _read(batch):
                nearest, _ = assign_block(vectors, low, high, centroids)
                far = ((vectors - centroids[nearest]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(far)], ["id", "cluster", "distance"])

    return blocks.mapInArrow(assign, "id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 16, rounds: int = 3) -> DataFrame:
    """All embeddings of 64 components, in steps of 1/64, in 16 clusters, with the spread of each and of all."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        "vec_id is not null and size(embedding) = 64 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = table.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    starts = vectors.orderBy(drawn, "vector").limit(k).collect()
    assigned, centroids = cluster(vectors, np.array([r.vector for r in starts], np.int64).reshape(-1, 64), rounds)
    folder = f"{run_dir(spark, 'embedding_clusters')}/assigned"
    assigned.write.parquet(folder)
    assigned = spark.read.parquet(folder)
    # from here on, a row for each cluster
    spread = {r.cluster: r.spread for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    about = [(i, spread.get(i, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

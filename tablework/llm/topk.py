"""Exact top-k search by inner product, a block at a time.

Candidates are put in the order of a Hilbert curve over their directions, so that similar ones share a block. A block keeps the largest and smallest value of each term, which
bound the score of every candidate in it. For each query the blocks are taken by falling bound, and scored through
their stored vectors until the bound can't reach the query's k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.curve import hilbert_keys
from tablework.session import ensure_checkpoint_dir, ship_package

BLOCK_ROWS = 512
CURVE_AXES, CURVE_BITS = 8, 7
QUERIES_AT_ONCE = 20_000


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; those that are shorter end in zeros."""
    values, sizes = vectors.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integers, through doubles where they hold every sum exactly."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


_NONE = np.iinfo(np.int64).min


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, scores: np.ndarray, found: np.ndarray) -> int:
    """Improve each query's best ``scores`` and their ids ``found``, best first, by more candidates.

    Free places have score ``_NONE``. Returns how often a query was compared with a block.
    """
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    # summed term maxima: the larger of q * high and q * low for every term
    bounds = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    k, compared = scores.shape[1], 0
    for turn in range(len(starts)):
        block = order[:, turn]
        # equal scores count too, as a smaller id wins
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), block] >= scores[:, -1])
        if not len(open_):
            break
        compared += len(open_)
        for b in np.unique(block[open_]):
            at = open_[block[open_] == b]
            some = slice(starts[b], starts[b] + BLOCK_ROWS)
            new = _product(queries[at], vectors[some])
            new[query_ids[at][:, None] == ids[some][None]] = _NONE
            new = np.concatenate([scores[at], new], 1)
            new_ids = np.concatenate([found[at], np.broadcast_to(ids[some], (len(at), len(ids[some])))], 1)
            best = np.lexsort((new_ids, ~new), axis=1)[:, :k]  # ~x falls as x rises, without overflow
            scores[at], found[at] = np.take_along_axis(new, best, 1), np.take_along_axis(new_ids, best, 1)
    return compared


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys that put vectors of similar direction next to each other, by their shadows on a few random axes."""
    axes = np.random.default_rng(0).standard_normal((vectors.shape[1], CURVE_AXES))
    along = vectors @ axes / np.maximum(np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1)
    cells = np.clip((along + 3) / 6 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return hilbert_keys(cells.astype(np.int64), CURVE_BITS)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``candidate_id`` and ``score`` of each query's k highest inner products.

    Both tables have ``id`` (long) and ``vector`` (array of long); rows with a null in either take no part. A
    repeated query is answered once, a repeated candidate may be found repeatedly. A candidate with the query's id is the query itself. Ties go to the smaller id, and vectors of different length
    count as if the shorter ended in zeros. Queries are sent to the executors in parts of about ``QUERIES_AT_ONCE``
    rows, each of which is one pass over the candidates.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    whole = lambda t: t.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    queries, candidates = whole(queries).distinct(), whole(candidates)
    width = candidates.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    key = F.arrow_udf(lambda v: pa.array(curve_keys(_matrix(v, width))), "long")("vector")
    candidates = candidates.withColumn("key", key).repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "vector")
    parts = 1 + queries.count() // QUERIES_AT_ONCE
    if parts > 1:
        candidates = candidates.checkpoint()  # sorted once for all passes
    results = []
    for part in range(parts):
        asked = queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toPandas()
        width = max(map(len, asked["vector"]), default=0)
        matrix = np.zeros((len(asked), width), np.int64)
        for row, vector in zip(matrix, asked["vector"]):
            row[: len(vector)] = vector
        sent = spark.sparkContext.broadcast((asked["id"].to_numpy(np.int64), matrix))

        def search(batches, sent=sent):
            query_ids, matrix = sent.value
            scores, best = np.full((len(matrix), k), _NONE), np.zeros((len(matrix), k), np.int64)
            for batch in batches:
                if not (len(batch) and len(matrix)):
                    continue
                vectors = _matrix(batch["vector"], matrix.shape[1])
                matrix = np.pad(matrix, ((0, 0), (0, vectors.shape[1] - matrix.shape[1])))
                for i in range(0, len(matrix), 1024):
                    part = slice(i, i + 1024)
                    search_blocks(query_ids[part], matrix[part], batch["id"].to_numpy(), vectors, scores[part], best[part])
            some = scores > _NONE
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, some.sum(1))), pa.array(best[some]), pa.array(scores[some])], ["query_id", "candidate_id", "score"])

        found = candidates.mapInArrow(search, "query_id long, candidate_id long, score long")
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate_id")
        best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        results.append(best.checkpoint() if parts > 1 else best)
    result = results[0]
    for other in results[1:]:
        result = result.union(other)
    return result.select("query_id", "rank", "candidate_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by inner product of components in steps of 1/256."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = vectors.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k(whole.where("id % 50 = 0"), whole).select(
        "query_id", "rank", F.col("candidate_id").alias("vec_id"), "score")

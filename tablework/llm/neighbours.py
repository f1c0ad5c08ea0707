"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a sample of the vectors again and again at the median of a random direction; every vector then falls
into one leaf of each tree. A query takes leaves from all trees through one priority queue, nearest first, and is
compared exactly with all vectors in them. How many leaves it takes is measured: some queries are first answered by
comparing them with everything, and the search opens as many leaves as found the wanted share of those neighbours.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import ship_package

TREES = 2
"""Each tree sends every vector to one more leaf, so the shuffle grows with their number."""
SAMPLE_ROWS = 20_000
"""Vectors that the trees are fitted on, about; all vectors are indexed."""
LEAF_ROWS = 1024
TASK_ROWS = 50_000
MEASURED_QUERIES = 64
RECALL = 0.95


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; those that are shorter end in zeros."""
    values, sizes = vectors.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


class Forest(NamedTuple):
    """Complete binary trees: the children of node i are 2i + 1 and 2i + 2, and the leaves follow the inner nodes."""

    depth: int
    planes: np.ndarray
    """By tree and node, the direction in which the node's vectors are told apart."""
    middles: np.ndarray

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """By row and tree, the number of the row's leaf; the leaves of all trees are numbered through."""
        found = np.empty((len(rows), len(self.planes)), np.int32)
        for t, (planes, middles) in enumerate(zip(self.planes, self.middles)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                # summed row by row, so that a vector takes the same way in every batch
                node = 2 * node + 1 + ((rows * planes[node]).sum(1) > middles[node])
            found[:, t] = node - len(middles) + (t << self.depth)
        return found

    def search(self, query: np.ndarray, most: int) -> list[int]:
        """The ``most`` leaves nearest to ``query``, by the squared distances to the planes that part it from them."""
        inner = (1 << self.depth) - 1
        past = self.planes @ query - self.middles
        queue, found = [(0.0, t, 0) for t in range(len(self.planes))], []
        while queue and len(found) < most:
            far, t, node = heapq.heappop(queue)
            while node < inner:
                side = past[t, node] > 0
                heapq.heappush(queue, (far + past[t, node] ** 2, t, 2 * node + 2 - side))
                node = 2 * node + 1 + side
            found.append(node - inner + (t << self.depth))
        return found


def grow_forest(sample: np.ndarray, depth: int, trees: int = TREES) -> Forest:
    rng, inner = np.random.default_rng(0), (1 << depth) - 1
    planes = rng.standard_normal((trees, inner, sample.shape[1]))
    planes /= np.linalg.norm(planes, axis=2, keepdims=True)
    middles = np.zeros((trees, inner))
    for t in range(trees):
        members = {0: sample}
        for node in range(inner):
            rows = members.pop(node)
            along = (rows * planes[t, node]).sum(1)
            middles[t, node] = np.median(along) if len(rows) else 0.0
            right = along > middles[t, node]
            members[2 * node + 1], members[2 * node + 2] = rows[~right], rows[right]
    return Forest(depth, planes, middles)


def _few_copies(ids: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the rows without repeated ones, and of equal vectors only the ``most`` with the smallest ids."""
    _, group = np.unique(np.ascontiguousarray(rows + 0.0).view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    same = group[order][1:] == group[order][:-1]
    order = order[np.concatenate([[True], ~(same & (ids[order][1:] == ids[order][:-1]))])]
    starts = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - starts < most]


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of queries and of their ``k`` nearest rows, and the distances; a row with the query's id is the query itself."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    kept = _few_copies(ids, rows, k + 1) if len(ids) and rows.shape[1] else np.arange(len(ids))
    ids, rows = ids[kept], rows[kept]
    norms = np.einsum("ij,ij->i", rows, rows)
    for i in range(0, len(queries) if len(ids) else 0, 512):
        some = queries[i : i + 512]
        own = np.einsum("ij,ij->i", some, some)
        about = own[:, None] + norms - 2 * some @ rows.T
        about[query_ids[i : i + 512, None] == ids] = np.inf
        last = np.partition(about, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        # products round, so whatever may be among the nearest is measured exactly
        q, r = np.nonzero((about <= (last + 1e-12 * (own + norms.max()))[:, None]) & (about < np.inf))
        score = np.sqrt(((some[q] - rows[r]) ** 2).sum(1))
        order = np.lexsort((ids[r], score, q))
        q, r, score = q[order], r[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((q[best] + i, kept[r[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _leaves_to_open(rows: DataFrame, forest: Forest, asked: tuple[np.ndarray, np.ndarray], k: int, width: int, recall: float) -> int:
    """How many leaves a query must open to find ``recall`` of its neighbours, measured on the queries ``asked``."""
    query_ids, queries = asked

    def search(batches):
        for batch in batches:
            vectors, ids = _matrix(batch["vector"], width), batch["id"].to_numpy()
            q, r, score = nearest(query_ids, queries, ids, vectors, k)
            leaves = forest.leaves(vectors[r])
            yield pa.RecordBatch.from_arrays(
                [pa.array(q), pa.array(score), pa.array(ids[r]), pa.array(list(leaves), pa.list_(pa.int32()))], ["query", "score", "id", "leaves"])

    found = rows.mapInArrow(search, "query long, score double, id long, leaves array<int>")
    best = found.groupBy("query").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "id", "leaves"))), 1, k).alias("best"))
    leaves = len(forest.planes) << forest.depth
    opened = []
    for query, neighbours in best.select("query", "best.leaves").collect():
        place = np.argsort(forest.search(queries[query], leaves))
        opened += [place[of].min() + 1 for of in neighbours]
    return int(np.quantile(opened, recall, method="higher")) if opened else 1


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``candidate_id`` and ``score`` of the ``k`` nearest candidates found for each query.

    Both tables have ``id`` (long) and ``vector``; others of their columns are ignored. The score is the Euclidean
    distance, ties go to the smaller id, and a candidate with the query's id is the query itself. Rows without an id
    take no part, nor do vectors that are null, zero or hold a null or a non-finite number. Vectors of different length
    count as if the shorter ended in zeros, and repeated rows count once. About ``recall`` of the true neighbours are found;
    in a table of up to ``LEAF_ROWS`` vectors, all. An empty table gives an empty result.
    """
    spark = candidates.sparkSession
    ship_package(spark)

    def fit(table: DataFrame) -> DataFrame:
        return table.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector")).where("""id is not null
            and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")

    queries, candidates = fit(queries), fit(candidates)
    n, width = candidates.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    asking, longest = queries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, longest)

    def drawn(table: DataFrame, rows: int, of: int) -> tuple[np.ndarray, np.ndarray]:
        some = table.where(F.pmod(F.xxhash64("id"), F.lit(max(1, of // rows))) == 0).limit(2 * rows).toArrow()
        return some["id"].to_numpy(), _matrix(some["vector"].combine_chunks(), width)

    depth = math.ceil(math.log2(max(1.0, min(n, SAMPLE_ROWS * LEAF_ROWS / 32) / LEAF_ROWS)))
    forest = grow_forest(drawn(candidates, SAMPLE_ROWS, n)[1] if depth else np.zeros((0, width)), depth, TREES if depth else 1)
    opened = _leaves_to_open(candidates, forest, drawn(queries, MEASURED_QUERIES, asking), k, width, recall) if depth else 1
    # a leaf's vectors and queries are dealt to several tasks if they are too many for one
    leaf_parts = math.ceil(n / (1 << depth) / TASK_ROWS) or 1
    query_parts = math.ceil(asking * opened / (len(forest.planes) << depth) / TASK_ROWS) or 1

    def to_lists(found: list) -> pa.Array:
        return pa.array(found, pa.list_(pa.int32()))

    own = F.arrow_udf(lambda v: to_lists(list(forest.leaves(_matrix(v, width)))), "array<int>")("vector")
    near = F.arrow_udf(lambda v: to_lists([forest.search(q, opened) for q in _matrix(v, width)]), "array<int>")("vector")

    def dealt(table: DataFrame, leaves, parts: int, part: str, other_parts: int, other: str) -> DataFrame:
        each = table.withColumn("leaf", F.explode(leaves)).withColumn(part, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return each.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        query_ids, ids = asked["id"].to_numpy(), rows["id"].to_numpy()
        q, r, score = nearest(query_ids, _matrix(asked["vector"].combine_chunks(), width), ids, _matrix(rows["vector"].combine_chunks(), width), k)
        return pa.table({"query_id": query_ids[q], "score": score, "id": ids[r]})

    task = "leaf", "part", "query_part"
    found = (
        dealt(candidates, own, leaf_parts, "part", query_parts, "query_part").groupBy(*task)
        .cogroup(dealt(queries, near, query_parts, "query_part", leaf_parts, "part").groupBy(*task))
        .applyInArrow(search, "query_id long, score double, id long")
    )
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias("candidate_id"), "found.score")


def neighbouring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors.where("id % 100 = 0"), vectors).withColumnRenamed("candidate_id", "vec_id")

"""Near-duplicate vectors by sorted projection passes.

In every pass, vectors get a key of concatenated random hyperplane signs and are put in the order of those keys,
so that similar ones tend to be near each other. Each vector is compared with a window of those that follow, and the
pairs of all passes that are similar enough are united. How close the keys lie shows how many passes it takes: vectors
that share a direction have similar keys, and need more. Within the groups found, links are then counted exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.components import connected_components, join_pairs
from tablework.session import ensure_checkpoint_dir, ship_package

WINDOW = 64
GROUP_BLOCK = 4096
KEY_BITS = 62
RECALL = 0.999


def passes_needed(rows: int, min_cosine: float, recall: float = RECALL, window: int = WINDOW) -> int:
    """How many passes find a pair at the threshold with probability ``recall`` among ``rows`` vectors in all directions.

    Two vectors at angle a agree in a sign with probability 1 - a / pi, and come within the window if their keys
    agree in about log2(rows / window) leading signs.
    """
    agree = 1 - math.acos(min_cosine) / math.pi
    together = agree ** max(1.0, math.log2(max(rows, 1) / window) + 1)
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _shared_signs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading signs two keys share."""
    return KEY_BITS - np.frexp((a ^ b).astype(np.float64))[1]


def _more_passes(chances: DataFrame, passes: int) -> DataFrame:
    """``place`` and ``passes`` of the places where ``passes`` find too few pairs.

    ``chances`` has a row for each vector and pass: the chance that the window holds a partner at the threshold.
    """
    steps = [passes, *(math.ceil(passes * 1.2**i) for i in range(1, 50))]
    each = chances.groupBy("place", "a").agg(F.avg("chance").alias("chance"))
    missed = each.groupBy("place").agg(F.array(*(F.avg(F.pow(1 - F.col("chance"), F.lit(n))) for n in steps)).alias("missed"))
    enough = F.array_position(F.transform("missed", lambda x: x <= 1 - RECALL), True)
    needed = F.get(F.array(*map(F.lit, steps)), F.when(enough > 0, enough - 1).otherwise(len(steps) - 1).cast("int"))
    return missed.select("place", needed.alias("passes")).where(F.col("passes") > passes)


def _keys(vectors: pa.Array, first: int, last: int) -> pa.Array:
    """Of every vector, its key in each pass from ``first`` to before ``last``."""
    passes = last - first
    keys = np.zeros((len(vectors), passes), np.int64)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = _units(vectors.take(pa.array(at)))
        for i in range(passes):
            planes = np.random.default_rng([size, first + i]).standard_normal((size, KEY_BITS))
            keys[at, i] = (rows @ planes > 0) @ (1 << np.arange(KEY_BITS)[::-1])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * passes), pa.array(keys.ravel()))


def near_duplicate_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = 0.93) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Rows with equal labels whose cosine is at least ``min_cosine`` are linked; ``n_links`` counts them,
    ``component_id`` is the smallest key that links lead to, and the row that has this key is kept. Rows without a
    label, and vectors that are null, zero or hold a null or a non-finite number, link with nothing, as do vectors of
    different length. Equal vectors are compared once and counted as often as they occur.
    """
    spark = table.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = table.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    fit = F.coalesce(F.expr("""label is not null and id is not null and exists(vector, x -> x != 0)
        and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""), F.lit(False))
    distinct = (
        rows.where(fit).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("part", F.struct("label", F.size("vector").alias("size"))).drop("label").checkpoint()
    )
    most = distinct.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    passes = passes_needed(most, min_cosine)
    agree = 1 - math.acos(min_cosine) / math.pi
    place = F.xxhash64("part")

    def in_order(vectors: DataFrame, first: int, last: int) -> DataFrame:
        """The vectors in the order of each pass; those with a number of ``passes`` only up to that."""
        keys = F.arrow_udf(lambda v: _keys(v, first, last), "array<long>")("vector")
        wanted = F.slice(keys, 1, F.col("passes") - first)
        return (
            vectors.select("part", "id", "vector", F.posexplode(wanted).alias("pass", "key"))
            .repartitionByRange("pass", "part", "key", "id").sortWithinPartitions("pass", "part", "key", "id")
            .select("id", "vector", "key", place.alias("place"), F.xxhash64("pass", "part").alias("run"))
        )

    def compare(batches):
        kept = None
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            # the last rows of a batch also meet the first of the next
            table = batch if kept is None else pa.concat_tables([kept, batch])
            kept = table.slice(max(0, len(table) - WINDOW))
            ids, runs = table["id"].combine_chunks(), table["run"].to_numpy()
            bounds = [0, *(np.flatnonzero(runs[1:] != runs[:-1]) + 1).tolist(), len(runs)]
            roots = np.arange(len(ids))
            # agreeing in one sign more than the row a window further on is enough to be met; where a run ends before, all are
            far = max(0, len(ids) - WINDOW)
            keys = table["key"].to_numpy()
            chance = np.where(runs[:far] == runs[WINDOW:], agree ** (_shared_signs(keys[:far], keys[WINDOW:]) + 1.0), 1.0)
            for first, last in zip(bounds, bounds[1:]):
                if last - first < 2:
                    continue
                rows = _units(table["vector"].slice(first, last - first).combine_chunks())
                for i in range(0, len(rows), 4 * WINDOW):
                    a, b = np.nonzero(rows[i : i + 4 * WINDOW] @ rows[i : i + 5 * WINDOW].T >= min_cosine)
                    join_pairs(roots, first + i + a, first + i + b)
                # a window full of similar vectors links them all
                ahead = max(0, len(rows) - WINDOW)
                chance[first : first + ahead][np.einsum("ij,ij->i", rows[:ahead], rows[WINDOW:]) >= min_cosine] = 1.0
            linked = np.flatnonzero(roots != np.arange(len(ids)))
            none = pa.nulls(len(linked), pa.int64()), pa.nulls(len(linked), pa.float64())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(roots[linked])), *none], ["a", "b", "place", "chance"])
            yield pa.RecordBatch.from_arrays(
                [ids[:far], pa.nulls(far, ids.type), table["place"].combine_chunks()[:far], pa.array(chance)], ["a", "b", "place", "chance"])

    kind = dict(distinct.dtypes)["id"]
    result = f"a {kind}, b {kind}, place long, chance double"
    met = in_order(distinct.withColumn("passes", F.lit(passes)), 0, passes).mapInArrow(compare, result).checkpoint()
    pairs = met.where("b is not null").select("a", "b")
    more = _more_passes(met.where("b is null"), passes).checkpoint()
    if most_passes := more.agg(F.max("passes")).first()[0]:
        crowded = distinct.withColumn("place", place).join(more, "place").drop("place")
        pairs = pairs.union(in_order(crowded, passes, most_passes).mapInArrow(compare, result).where("b is not null").select("a", "b"))
    groups = connected_components(pairs.distinct())
    # members with their group's smallest id, that one included
    members = groups.union(groups.select("root", "root").distinct()).toDF("id", "root").join(distinct, "id").checkpoint()
    sizes = members.groupBy("root").agg(F.count("*").alias("size"))
    blocks = members.join(sizes, "root").withColumn("blocks", F.ceil(F.col("size") / GROUP_BLOCK).cast("int"))
    # blocks of a large group meet each other in tasks of their own; small groups share tasks
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    each = F.sequence(F.lit(0), F.col("blocks") - 1)
    tasks = F.when(F.col("blocks") == 1, F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(1024)).alias("task"), F.lit(True).alias("asks"), F.lit(True).alias("meets")))).otherwise(F.concat(
        F.transform(each, lambda j: F.struct(F.xxhash64("root", own, j).alias("task"), F.lit(True).alias("asks"), F.lit(False).alias("meets"))),
        F.transform(each, lambda i: F.struct(F.xxhash64("root", i, own).alias("task"), F.lit(False).alias("asks"), F.lit(True).alias("meets")))))
    met = blocks.select("root", "id", "vector", "copies", F.explode(tasks).alias("x")).select("root", "id", "vector", "copies", "x.*")

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("root")
        roots, asks, meets = table["root"].to_numpy(), table["asks"].to_numpy(), table["meets"].to_numpy()
        copies, links = table["copies"].to_numpy(), np.zeros(len(table), np.int64)
        bounds = [0, *(np.flatnonzero(roots[1:] != roots[:-1]) + 1).tolist(), len(roots)]
        for first, last in zip(bounds, bounds[1:]):
            rows = _units(table["vector"].slice(first, last - first).combine_chunks())
            other = meets[first:last]
            for i in range(0, len(rows), 1024):
                near = rows[i : i + 1024] @ rows[other].T >= min_cosine
                links[first + i : first + i + len(near)] = near @ copies[first:last][other]
        return pa.table({"id": table["id"], "links": links}).filter(pa.array(asks))

    links = met.groupBy("task").applyInArrow(count, f"id {kind}, links long").groupBy("id").agg(F.sum("links").alias("links"))
    found = members.select("id", "root", "vector", F.col("part.label").alias("label")).join(links, "id")
    # vectors outside the groups are linked with their copies only
    lone = distinct.where("copies > 1").join(members, "id", "left_anti").select(
        "id", F.col("id").alias("root"), "vector", F.col("part.label").alias("label"), F.col("copies").alias("links"))
    known = found.unionByName(lone).select("root", "vector", "label", "links").checkpoint()
    return rows.withColumn("fit", fit).alias("r").join(
        known.alias("k"), F.expr("r.fit and r.label = k.label and r.vector = k.vector"), "left").select(
        F.col("r.id").alias(key), F.coalesce(F.col("k.links") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("k.root", "r.id").alias("component_id"), F.coalesce(F.expr("k.root is null or k.root = r.id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

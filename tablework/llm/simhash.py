"""SimHash near-duplicates: fingerprints of word shingles, linked within a Hamming distance.

Links are found with vantage-point trees. A tree over a sample of fingerprints deals all of them to shards:
at each of its nodes those within a radius of the vantage point go one way and the others the other way. By the
triangle inequality two fingerprints within the allowed distance can only be parted if the inner one lies
near the radius, so just those are copied across, and every pair meets in at least one shard. A shard is
split further by the same rule until groups are small enough to compare all pairs. Fingerprints too close to each
other to be parted so are dealt to blocks, of which every two meet in a shard.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.components import connected_components, join_pairs
from tablework.session import ensure_checkpoint_dir, ship_package

COMPARED_AT_ONCE = 512
SHARD_ROWS = 25_000
SAMPLE_ROWS = 100_000


def _fingerprint(text: str | None, shingle_words: int) -> bytes:
    words = b" ".join((text or "").encode().lower().split())
    if not words:
        return bytes(8)
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    begins, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(words)]
    digest = xxhash.xxh64_digest
    hashes = [digest(words[a:b], 42) for a, b in zip(begins, ends[shingle_words - 1 :] or [len(words)])]
    ones, step = np.zeros(64, np.int64), 1 << 14
    for i in range(0, len(hashes), step):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes[i : i + step]), np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes)).tobytes()


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of a text, as a signed long.

    Words are runs without ASCII white space, with A-Z in lower case. A shorter text is one shingle; a null
    text or one without words has fingerprint 0.
    """

    def of(texts: pa.Array) -> pa.Array:
        joined = b"".join(_fingerprint(x.as_py(), shingle_words) for x in texts)
        return pa.array(np.frombuffer(joined, ">i8").astype(np.int64))

    return F.arrow_udf(of, "long")(F.col(text) if isinstance(text, str) else text)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


class Node(NamedTuple):
    point: np.int64
    radius: int
    inner: Node | Leaf
    outer: Node | Leaf


class Leaf(NamedTuple):
    """The shards from number ``first`` on, one for every two of its ``blocks`` and for each block by itself."""

    first: int
    blocks: int


def _vantage(points: np.ndarray, max_bits: int, rng: np.random.Generator) -> tuple[np.int64, int] | None:
    """The vantage point and radius that leave the fewest pairs to compare; none if a split saves less than a tenth."""
    some = points[:: -(-len(points) // 4096)]
    found, least = None, 0.9
    for point in rng.choice(points, min(8, len(points)), replace=False):
        inner = np.cumsum(np.bincount(_distance(some, point), minlength=65)) / len(some)
        outer = 1 - np.concatenate([np.zeros(max_bits), inner])[:65]
        pairs = inner**2 + outer**2
        if pairs.min() < least:
            found, least = (point, int(pairs.argmin())), pairs.min()
    return found


def _split(points: np.ndarray, point: np.int64, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Which points are within the radius and which can be near one beyond it; those at the border are both."""
    far = _distance(points, point).astype(int)
    return far <= radius, far > radius - max_bits


def vantage_tree(sample: np.ndarray, rows: int, max_bits: int) -> tuple[Node | Leaf, int]:
    """A tree for ``rows`` fingerprints like those in the sample, and the number of its shards.

    Points copied across a border count on both sides, and parts are split until they are expected to hold at most
    ``SHARD_ROWS``. Where all points are too close to each other for that, they are dealt to blocks, and every two
    blocks meet in a shard of their own.
    """
    rng, shards = np.random.default_rng(0), 0
    share = rows / max(len(sample), 1)

    def grow(points: np.ndarray) -> Node | Leaf:
        nonlocal shards
        blocks = 1
        if len(points) * share > SHARD_ROWS and len(points) >= 32:
            if found := _vantage(points, max_bits, rng):
                inner, outer = _split(points, *found, max_bits)
                return Node(*found, grow(points[inner]), grow(points[outer]))
            blocks = math.ceil(2 * len(points) * share / SHARD_ROWS)
        shards += blocks * (blocks + 1) // 2
        return Leaf(shards - blocks * (blocks + 1) // 2, blocks)

    return grow(sample), shards


def _deal(tree: Node | Leaf, points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point's index and a shard in which it takes part."""
    found, todo = [], [(tree, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, Node):
            inner, outer = _split(points[at], node.point, node.radius, max_bits)
            todo += [(node.inner, at[inner]), (node.outer, at[outer])]
            continue
        own = (points[at].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % node.blocks
        for other in range(node.blocks):
            low, high = np.minimum(own, other), np.maximum(own, other)
            found.append((at, (node.first + high * (high + 1) // 2 + low).astype(np.int32)))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def link_within(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For distinct fingerprints, the smallest index that each is linked to, directly or through others."""
    roots, rng = np.arange(len(points)), np.random.default_rng(1)
    todo = [np.arange(len(points))]
    while todo:
        at = todo.pop()
        split = _vantage(points[at], max_bits, rng) if len(at) > COMPARED_AT_ONCE else None
        if split:
            todo += [at[part] for part in _split(points[at], *split, max_bits)]
            continue
        for i in range(0, len(at), COMPARED_AT_ONCE):
            block = points[at[i : i + COMPARED_AT_ONCE]]
            for j in range(i, len(at), 8 * COMPARED_AT_ONCE):
                a, b = np.nonzero(_distance(block[:, None], points[at[j : j + 8 * COMPARED_AT_ONCE]][None]) <= max_bits)
                join_pairs(roots, at[i + a], at[j + b])
    return roots


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every row.

    Rows belong together if a chain of fingerprints that differ in at most ``max_bits`` bits joins them;
    ``component_id`` is the smallest key of the group. Rows without a key still join others and get the
    group's id, which is null if no row of the group has a key. Repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    prints = docs.select(F.col(key).alias("key"), fingerprint(text, shingle_words).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("key").alias("first")).checkpoint()
    n = distinct.count()
    every = max(1, n // SAMPLE_ROWS)
    sample = distinct.where(F.pmod(F.xxhash64("print"), F.lit(every)) == 0).select("print").toPandas()["print"].to_numpy(np.int64)
    tree, _ = vantage_tree(np.sort(sample), n, max_bits)

    def shards(points: pa.Array) -> pa.Array:
        at, leaf = _deal(tree, points.to_numpy(zero_copy_only=False), max_bits)
        order = np.argsort(at, kind="stable")
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(at[order], np.arange(len(points) + 1)).astype(np.int32)), pa.array(leaf[order]))

    def link(table: pa.Table) -> pa.Table:
        points = np.sort(table["print"].to_numpy())
        roots = link_within(points, max_bits)
        linked = roots != np.arange(len(points))
        return pa.table({"a": points[linked], "b": points[roots[linked]]})

    links = (
        distinct.select("print", F.explode(F.arrow_udf(shards, "array<int>")("print")).alias("shard"))
        .groupBy("shard").applyInArrow(link, "a long, b long")
    )
    groups = connected_components(links)
    root = F.coalesce("root", "print")
    grouped = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select("print", "first", root.alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    # written out, so that both sides of the next join are dealt anew and Spark can split a frequent fingerprint
    by_print = grouped.join(smallest, "root").select("print", "component_id").checkpoint()
    return prints.join(by_print, "print").select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint in hexadecimal digits."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

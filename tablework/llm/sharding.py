"""Sharding by sampled splitters: shards of nearly equal size that keep equal texts together.

Rows are ordered by a hash of their text. A sample of keys, in which large rows are likelier, gives the borders of many
small ranges of about equal size; a range that a frequent text overfills is divided further. Totals of the ranges
then place every row in the whole order without any task that sees more than a range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.session import ensure_checkpoint_dir

RANGE_ROWS = 50_000
SAMPLES_PER_RANGE = 20
TOGETHER = 0.1
"""Equal texts of up to this part of a shard are never divided."""
_PREFIX_BITS = 16


def _borders(rows: DataFrame, total: int, ranges: int) -> DataFrame:
    """``lo``, ``hi`` and ``range``: about ``ranges`` key ranges of equal size, by a size-weighted sample of keys."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.least(F.lit(1.0), F.col("size") * F.lit(wanted / max(total, 1)))
    drawn = rows.where(F.pmod(F.xxhash64("key", "id", F.lit(7)), F.lit(1 << 30)) < chance * (1 << 30))
    # equal counts of sampled keys between borders; a key that is drawn again and again gets a range of its own
    keys = F.sort_array(F.collect_list("key"))
    at = F.transform(F.sequence(F.lit(1), F.lit(ranges)), lambda i: (i * F.size("keys") / F.lit(ranges + 1)).cast("int"))
    picked = drawn.agg(keys.alias("keys")).select(F.transform(at, lambda i: F.get("keys", i)).alias("b"))
    twice = F.array_distinct(F.filter("b", lambda x, i: (i > 0) & (F.get("b", i - 1) == x)))
    lowest, highest = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    after = F.transform(F.filter(twice, lambda x: x < highest), lambda x: x + 1)
    borders = picked.select(F.array_sort(F.array_distinct(F.array_compact(F.concat(F.array(lowest), "b", after)))).alias("b"))
    return borders.select(F.posexplode("b").alias("range", "lo"), "b").select(
        "range", "lo", F.coalesce(F.get("b", F.col("range") + 1) - 1, highest).alias("hi"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0) of every row.

    A row's size is the bytes of its text and 16 more. Shards differ in size by about a row, or by the equal texts
    that are kept together; a text whose copies take more than ``TOGETHER`` of a shard is divided. A null text counts
    as an empty one, though its ``text_crc32`` is null. Rows without a key and repeated rows are placed like others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.col(text).cast("binary")
    rows = docs.select(
        F.col(key).alias("id"), (F.coalesce(F.octet_length(content), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(content).alias("crc"), F.xxhash64(F.coalesce(content, F.lit(b""))).alias("key")).checkpoint()
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(4 * shards, math.ceil(n / RANGE_ROWS))
    # each border range is listed under all the key prefixes that it touches, so that rows find theirs by equality
    prefix = lambda c: F.shiftright(F.col(c), 64 - _PREFIX_BITS)
    borders = _borders(rows, total, ranges).withColumn("prefix", F.explode(F.sequence(prefix("lo"), prefix("hi"))))
    placed = rows.withColumn("prefix", prefix("key")).join(F.broadcast(borders), "prefix").where("key between lo and hi").drop("prefix", "lo", "hi")
    full = placed.groupBy("range").agg(F.sum("size").alias("range_size"))
    share, shard_size = max(1, total // ranges), max(total, 1) / shards
    parts = full.select("range", F.ceil(F.col("range_size") / (2 * share)).alias("parts"))
    split = placed.join(F.broadcast(parts), "range")
    # only texts too large to stay together are divided by id; there are fewer than shards / TOGETHER of them
    large = split.where("parts > 1").groupBy("key").agg(F.sum("size").alias("s")).where(F.col("s") > TOGETHER * shard_size).select("key", F.lit(True).alias("large"))
    by = F.when(F.col("large"), F.xxhash64("id", F.lit(3))).otherwise(F.xxhash64("key", F.lit(3)))
    dealt = split.join(F.broadcast(large), "key", "left").withColumn("part", F.pmod(by, F.col("parts"))).drop("parts", "large")
    # where each part begins in the whole order
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt.groupBy("range", "part").agg(F.sum("size").alias("s"), F.count("*").alias("n")).select(
        "range", "part", F.coalesce(F.sum("s").over(order), F.lit(0)).alias("size_before"), F.coalesce(F.sum("n").over(order), F.lit(0)).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("key", "id", "crc", "size")
    equal = Window.partitionBy("range", "part", "key")
    located = (
        dealt.withColumns({
            "to": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)), "row": F.row_number().over(inside)})
        .withColumns({"group_from": F.min(F.col("to") - F.col("size")).over(equal), "group_to": F.max("to").over(equal)})
        .join(F.broadcast(begins), ["range", "part"])
    )
    whole = F.col("group_to") - F.col("group_from") <= TOGETHER * shard_size
    middle = F.when(whole, (F.col("group_from") + F.col("group_to")) / 2).otherwise(F.col("to") - F.col("size") / 2)
    sharded = located.select(
        "id", "size", "crc", F.least(F.lit(shards - 1), F.floor((F.col("size_before") + middle) / shard_size)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("row") - 1).alias("place")).checkpoint()
    firsts = sharded.groupBy("shard").agg(F.min("place").alias("first"))
    return sharded.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

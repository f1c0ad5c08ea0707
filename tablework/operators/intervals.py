"""Interval lookup: give each id the value of the last interval that holds it.

Overlapping intervals are first turned into steps: points from which on one interval wins, up to the next point.
Each key's steps are one sorted array (sized by the number of intervals, not by the data), in which a row finds its
place by halving. So a lookup is an equi-join on the key, without a range join or a fan-out of the looked-up rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An interval from point number a to before b is covered by blocks of 1, 2, 4, ... points, at most two of each size.
_BLOCKS = """transform(filter(flatten(transform(
    transform(sequence(0, 31), j -> struct(j, shiftright(a + shiftleft(1L, j) - 1, j) as first, shiftright(b, j) as end)),
    x -> if(x.first < x.end, array(
        struct(x.j as size, x.first as block, x.first % 2 = 1 as used), struct(x.j as size, x.end - 1 as block, x.end % 2 = 1 as used)), array()))),
    x -> x.used), x -> struct(x.size, x.block, cast(null as bigint) as start))"""


def _blocks_of(point: str, start: str) -> str:
    """The block of each size that holds a point."""
    return f"transform(sequence(0, 31), j -> struct(j as size, shiftright({point}, j) as block, {start} as start))"


def interval_steps(intervals: DataFrame, key: str, lo: str = "lo", hi: str = "hi", order: str = "k", payload: str = "v") -> DataFrame:
    """``key``, ``start`` and ``v``: from ``start`` to before the key's next one, the interval of highest ``order`` has payload ``v``.

    Bounds are whole numbers, both inclusive; ``v`` is null where no interval holds. The work grows with n log n for
    n intervals of a key, however they overlap, and is dealt out by the key once.
    """
    valid = intervals.where(F.col(lo) <= F.col(hi)).select(
        key, F.struct(F.col(order).alias("k"), F.col(payload).alias("v")).alias("win"),
        F.col(lo).cast("bigint").alias("opens"), (F.col(hi).cast("bigint") + 1).alias("ends"))
    ends = valid.withColumn("at", F.explode(F.array("opens", "ends")))
    numbered = ends.withColumn("i", F.dense_rank().over(Window.partitionBy(key).orderBy("at")).cast("bigint") - 1)
    spans = numbered.groupBy(key, "win", "opens", "ends").agg(F.min("i").alias("a"), F.max("i").alias("b"))
    blocks = spans.select(key, "win", F.expr(f"inline(concat({_BLOCKS}, {_blocks_of('a', 'opens')}, {_blocks_of('b', 'ends')}))"))
    best = F.max(F.when(F.col("start").isNull(), F.col("win"))).over(Window.partitionBy(key, "size", "block"))
    return (
        blocks.withColumn("best", best).where("start is not null")
        .groupBy(key, "start").agg(F.max("best").alias("best")).select(key, "start", F.col("best.v").alias("v"))
    )


def last_matching_interval(
    rows: DataFrame,
    intervals: DataFrame,
    key: str,
    value_col: str,
    out: str,
    lo: str = "lo",
    hi: str = "hi",
    order: str = "k",
    payload: str = "v",
) -> DataFrame:
    """Add ``out``: the ``payload`` of the highest-``order`` interval with ``lo <= value <= hi``.

    ``intervals`` has columns ``key, order, lo, hi, payload``; bounds and values are whole numbers. Rows whose value
    is null or lies in no interval get null.
    """
    steps = interval_steps(intervals, key, lo, hi, order, payload)
    packed = steps.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("start", "v"))).alias("_steps")).withColumn(
        "_jumps", F.expr("transform(sequence(cast(log2(size(_steps)) as int) + 1, 0, -1), j -> shiftleft(1, j))"))
    # the number of steps that start at or before the value
    passed = F.aggregate("_jumps", F.lit(0), lambda n, jump: F.when(
        F.get("_steps", n + jump - 1)["start"] <= F.col(value_col), n + jump).otherwise(n))
    return (
        rows.join(packed, key, "left")
        .withColumn(out, F.get("_steps", passed - 1)["v"])
        .drop("_steps", "_jumps")
    )

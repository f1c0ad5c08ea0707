"""Connected components: of index pairs within a task, and of link tables of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.session import ensure_checkpoint_dir


def join_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a[i]`` and ``b[i]`` for every i; ``roots[x]`` stays the smallest index of x's group."""
    while len(a):
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low < high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(roots, high, low)
        while (further := roots[roots])[roots > further].size:
            roots[:] = further


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as columns ``node`` and ``root``.

    ``links`` has two columns of one type. Nodes that are the smallest of their component don't appear.
    Every round lets each node's neighbours point to the smallest of them, so that paths shorten by a
    factor; only links, never whole components, meet in one place. Each round is a checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.toDF("a", "b").columns)
    state = (
        links.toDF("a", "b").where(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    )
    seen = None
    while True:
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == seen or not now[0]:
            return state
        seen = now
        both = state.union(state.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (
            both.join(lowest, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        state = (
            larger.join(lowest, "node").select(F.explode(F.array(
                F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root"))
            )).alias("link")).select("link.*").where("node != root").distinct().checkpoint()
        )

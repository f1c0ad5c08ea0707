"""Reconciliation and enrichment building blocks.

Joins are left to the planner: adaptive execution turns a join into a broadcast only after
measuring the small side at run time, so no side is broadcast on a guess.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_totals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_measures: Sequence[str],
    right_measure: str,
    out: str = "totale_differenza",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Gap between two sources' totals, keyed by ``keys``.

    The left total of a key is the sum of the per-measure sums (null when any of them is
    null); the right total is the sum of ``right_measure``. Each left key takes the right total
    of the same key; the result is ``sum(right) - sum(left)`` over the left keys, so keys only on
    the right do not count. Returns (difference, left totals, right totals).
    """
    left_total = None
    for m in left_measures:
        s = F.sum(m)
        left_total = s if left_total is None else left_total + s
    left_totals = left.groupBy(*keys).agg(left_total.alias("left_total"))
    right_totals = right.groupBy(*keys).agg(F.sum(right_measure).alias("right_total"))
    attached = left_totals.join(right_totals, list(keys), "left")
    diff = attached.agg((F.sum("right_total") - F.sum("left_total")).alias(out))
    return diff, left_totals, right_totals


def fill_sentinels(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls per column by a marker value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def miss_rate(
    enriched: DataFrame,
    group: str,
    is_miss,
    count_col: str = "cnt_error_city",
    pct_col: str = "prc_error_city",
) -> DataFrame:
    """Count and percentage of misses per group; groups without a miss are left out.

    One conditional aggregate replaces two aggregates joined back together. The percentage is
    ``misses * 100 / rows``, multiplied before dividing.
    """
    per_group = enriched.groupBy(group).agg(
        F.count_if(is_miss).alias(count_col), F.count("*").alias("_rows")
    )
    return per_group.where(F.col(count_col) > 0).select(
        group, count_col, ((F.col(count_col) * 100) / F.col("_rows")).alias(pct_col)
    )

"""Top-k per group with ties kept.

The job states only ``rank() <= k`` over a window; Catalyst turns the filter into a group
limit in two steps: a partial limit before the shuffle keeps each task's own top-k rows (ties
included) per group, and the window after the shuffle ranks only those candidates. A group
with very many rows therefore never reaches one task whole; at most ``k`` (plus ties) rows per
group per map task cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group: Sequence[str],
    order_col: str,
    k: int,
    rank_col: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Keep rows ranked at most ``k`` by ``order_col`` descending within ``group``.

    ``rank`` is 1 + the number of rows with a strictly larger value; with ``dense`` it is 1 +
    the number of distinct larger values.
    """
    fn = F.dense_rank if dense else F.rank
    w = Window.partitionBy(*group).orderBy(F.col(order_col).desc())
    ranked = df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= k)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))

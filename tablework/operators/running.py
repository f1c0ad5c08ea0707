"""Running totals over a global order without funnelling all rows into one task.

Rows are split into ordered buckets: months of a date, say, or ranges of about equal size that Spark
draws from a sample. Each bucket computes its own running sum in parallel; the offset of a bucket is
the sum of all earlier buckets, taken from the small per-bucket total table. The only
single-partition step runs over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.session import ensure_checkpoint_dir


def grand_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Attach the sum of ``value`` over all rows to every row (a one-row broadcast join)."""
    total = df.agg(F.sum(value).alias(out))
    return df.crossJoin(F.broadcast(total))


def bucketed_running_sum(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column,
) -> DataFrame:
    """Running sum of ``value`` in ``order``; ``bucket`` must be non-decreasing in ``order``."""
    with_bucket = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = with_bucket.groupBy("_bucket").agg(F.sum(value).alias("_bucket_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        with_bucket.withColumn("_inside", F.sum(value).over(inside))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + F.col("_inside"))
        .drop("_bucket", "_inside", "_offset")
    )


def running_sums(df: DataFrame, order: Sequence[str | Column], sums: dict[str, str]) -> DataFrame:
    """Add a running sum for each ``column: name`` of ``sums``, over all rows in ``order``.

    Rows that are equal in ``order`` follow each other by a hash of all their columns, so that even a single value's
    rows are shared out among the tasks. Maps can't be hashed, so ``df`` may hold none.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = [*order, "_tie"]
    # kept, so that the number of its range stays with each row
    ranges = (
        df.withColumn("_tie", F.xxhash64(*df.columns)).repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id()).checkpoint()
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_{n}") for c, n in sums.items()])
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"_{n}") for n in sums.values()])
    return (
        ranges.withColumns({n: F.sum(c).over(inside) for c, n in sums.items()})
        .join(F.broadcast(offsets), "_range")
        .select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums.values()])
    )

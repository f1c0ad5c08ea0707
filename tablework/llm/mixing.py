"""Mixing sources to target weights by weighted fair queueing.

Every source offers its documents in a shuffled order, again and again up to a limit. A document's virtual finish time
is the tokens that its source has offered up to it, divided by the source's target. Documents taken by finish time give
every source its share at any point of the mix. As the targets add up to the total budget, it is spent at time 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.running import running_sums
from tablework.session import ensure_checkpoint_dir

SLICE_ROWS = 4_000


def word_count(text: str | Column) -> Column:
    """The number of words (runs without ASCII white space) of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, repeats: int) -> DataFrame:
    """Adds ``target`` to ``source`` and ``source_size``: the tokens that each source is to give.

    ``weights`` apply to the sources by code point, null last, and repeat. A source gives at most ``repeats`` times its
    size; what it can't give is shared by weight among the others. ``budget`` is relative to all sizes.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    # fill the sources in the order in which they reach their limit; the level at which all is spent sets the others
    fills = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, onwards = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    return (
        sizes.withColumns({"weight": weight, "most": F.col("source_size") * float(repeats)})
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (budget * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target"))
    )


def mix_sources(docs: DataFrame, size: Column, weights: list[float], budget: float = 1.5, repeats: int = 2, source: str = "source", column: str = "mix", seed: int = 11) -> DataFrame:
    """All rows with an extra struct column, named by ``column``: ``size``, ``source_size``, ``target`` and ``finish``.

    ``finish`` holds the virtual finish time of each time that the mix takes the document, none if it is left out;
    one row for each of them, sorted by it, is the mix. It ends before the first document that would exceed the total
    budget. ``budget`` is relative to the size of all documents. The order is a hash of the whole row, so that reruns
    agree. A null source is a source of its own; documents of size 0 are never taken.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = docs.columns
    plain = [f"c{i}" for i in range(len(names))]  # own names can't clash with those of the helper columns
    of = plain[names.index(source)]
    hashed = [c for c, field in zip(plain, docs.schema.fields) if "map" not in field.dataType.simpleString()]
    slices = 1 << max(0, math.ceil(math.log2(max(docs.count(), 1) / SLICE_ROWS)))
    rows = docs.select("*", size.cast("long").alias("size")).toDF(*plain, "size").withColumns({
        "queue": F.struct(F.col(of).alias("source")), "place": F.xxhash64(F.lit(seed), *hashed)})
    rows = rows.withColumn("slice", F.pmod("place", F.lit(slices)))
    # totals of each source, and of its slices before each slice: no task sees a whole source
    sums = rows.groupBy("queue", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).checkpoint()
    sizes = sums.groupBy("queue").agg(F.sum("slice_size").alias("source_size")).select("queue.source", "source_size")
    targets = source_targets(sizes, weights, budget, repeats).select(F.struct("source").alias("queue"), "source_size", "target")
    known = sums.join(targets, "queue").select("queue", "slice", "before", "source_size", "target").checkpoint()
    offered = Window.partitionBy("queue", "slice").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(known, ["queue", "slice"]).withColumn("offered", F.col("before") + F.sum("size").over(offered))
    times = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda i: F.col("offered") + i * F.col("source_size"))
    places = F.transform(times, lambda x: F.struct(F.try_divide(x, F.col("target")).alias("finish"), F.col("place").alias("place")))
    offers = placed.where("size > 0").select("size", F.inline(places))
    # narrow rows are sorted, and where they are cut off is a single one
    spent = running_sums(offers, ["finish", "place"], {"size": "spent"})
    total = F.broadcast(sizes.agg((budget * F.sum("source_size")).alias("total")))
    last = spent.crossJoin(total).where("spent <= total").agg(F.max(F.struct("finish", "place")).alias("last"))
    placed = placed.crossJoin(F.broadcast(last))
    taken = F.filter(places, lambda x: (x <= F.col("last")) & (F.col("size") > 0))
    finish = F.coalesce(taken["finish"], F.array().cast("array<double>"))
    mix = F.struct("size", "source_size", "target", finish.alias("finish"))
    return placed.select(*plain, mix.alias("mix")).toDF(*names, column)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of the documents takes each: sources weigh 3, 1, 2, repeating, and give 150% of all words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(docs, word_count("text"), [3, 1, 2])
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.finish")).alias("taken"))

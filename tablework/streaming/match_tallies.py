"""Per-match event tallies from the match event feed read as an append-only stream.

The tallies are a streaming aggregation in update mode: Spark keeps the per-match counts in
its checkpointed state store and emits, per micro-batch, the full new tallies of the matches
that changed. ``foreachBatch`` upserts those rows into a table bucketed by match id,
rewriting only the touched buckets. Because each emitted row is a complete value, replaying
a batch after a restart writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablework.operators.incremental import overwrite_partitions, read_or_empty
from tablework.sources.tables import SCHEMAS

TALLY_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("goals", T.LongType()),
        T.StructField("own_goals", T.LongType()),
        T.StructField("cards", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def tallies(events: DataFrame) -> DataFrame:
    """Goals (goal or penalty), own goals, cards and all events per match."""
    t = F.col("event_type")
    return events.groupBy("match_id").agg(
        F.count_if(t.isin("goal", "penalty")).alias("goals"),
        F.count_if(t == "owngoal").alias("own_goals"),
        F.count_if(t.endswith("card")).alias("cards"),
        F.count(F.lit(1)).alias("events"),
    )


def upsert_tallies(updates: DataFrame, table_path: str, buckets: int) -> None:
    """Replace the rows of the updated matches; other matches keep their rows."""
    spark = updates.sparkSession
    upd = updates.withColumn("bucket", F.pmod(F.col("match_id"), F.lit(buckets)).cast("int"))
    touched = upd.select("bucket").distinct()
    old = read_or_empty(spark, table_path, TALLY_SCHEMA).join(touched, "bucket", "left_semi")
    kept = old.join(upd.select("match_id"), "match_id", "left_anti")
    overwrite_partitions(kept.unionByName(upd), table_path, ["bucket"])


def start(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    buckets: int = 16,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start tallying match events arriving as Parquet files under ``source``.

    ``state_partitions`` sizes the aggregation state: Spark fixes the number of state
    partitions when the query first starts and keeps it in the checkpoint, so it should match
    the expected number of matches rather than a session default tuned for batch jobs.
    """
    reader = spark.readStream.schema(SCHEMAS["match_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        tallies(reader.parquet(source))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: upsert_tallies(df, table_path, buckets))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_tallies(spark: SparkSession, table_path: str) -> DataFrame:
    t = read_or_empty(spark, table_path, TALLY_SCHEMA)
    return t.select("match_id", "goals", "own_goals", "cards", "events")

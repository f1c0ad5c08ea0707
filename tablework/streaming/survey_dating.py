"""Date survey responses as export files arrive, one export per file, in any order.

Each micro-batch stores its exports (partitioned by survey and file name, so a replayed batch
rewrites the same folders) and then re-dates only the surveys it touched, from all stored
exports of those surveys, rewriting their output partitions. An export arriving out of date
order is therefore taken into account exactly as if it had arrived in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablework.operators.incremental import read_or_empty
from tablework.plans.surveys import date_latest_export
from tablework.sources.tables import SCHEMAS

STORED = T.StructType(
    [f for f in SCHEMAS["survey_exports"].fields if f.name not in ("survey", "file_name")]
    + [T.StructField("survey", T.StringType()), T.StructField("file_name", T.StringType())]
)
DATED = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("data_invio", T.DateType()),
        T.StructField("answers", T.ArrayType(T.StringType())),
        T.StructField("survey", T.StringType()),
    ]
)


def process_batch(batch: DataFrame, root: str) -> None:
    spark = batch.sparkSession
    (
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("survey", "file_name").parquet(f"{root}/exports")
    )
    touched = batch.select("survey").distinct()
    stored = read_or_empty(spark, f"{root}/exports", STORED).join(touched, "survey", "left_semi")
    dated = date_latest_export(stored.select(*SCHEMAS["survey_exports"].fieldNames()))
    (
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("survey").parquet(f"{root}/dated")
    )


def start(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start dating exports arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(SCHEMAS["survey_exports"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(df, root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_dated(spark: SparkSession, root: str) -> DataFrame:
    t = read_or_empty(spark, f"{root}/dated", DATED)
    return t.select("survey", "response_id", "data_invio", "answers")

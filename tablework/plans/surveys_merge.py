"""Maintain one table of all survey responses, upserting exports in date order.

The table is keyed by survey and response id. Applying an export inserts its ids or replaces
their submission time and answers when the export is later than the one that last wrote them;
ids missing from later exports stay. Rows with a null id, or whose id repeats within its
export, are quarantined instead of merged. A ledger of applied exports makes re-applying one
a no-op, and the merge itself only keeps the latest and earliest export per key, so replaying
an export after a failure changes nothing either.

The table is partitioned by survey; an update rewrites only the surveys it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.operators.incremental import (
    new_loads,
    overwrite_partitions,
    read_or_empty,
    record_loads,
)
from tablework.plans.surveys import export_catalog, with_export_date
from tablework.sources.tables import read_table
from tablework.session import ensure_checkpoint_dir, run_dir

EXPORT_KEY = ["survey", "file_name"]
_LEDGER = T.StructType([T.StructField("survey", T.StringType()),
                        T.StructField("file_name", T.StringType())])
_TABLE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("data_invio", T.TimestampNTZType()),
        T.StructField("answers", T.ArrayType(T.StringType())),
        T.StructField("first_export", T.DateType()),
        T.StructField("last_export", T.DateType()),
        T.StructField("_last_file", T.StringType()),
        T.StructField("survey", T.StringType()),
    ]
)


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated export rows split into mergeable rows and quarantined ones (with a reason)."""
    key = [*EXPORT_KEY, "rid"]
    with_id = rows.where(F.col("rid").isNotNull())
    repeated = with_id.groupBy(*key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(*key)
    rejected = with_id.join(repeated, key, "left_semi").withColumn("reason", F.lit("repeated_id"))
    without_id = rows.where(F.col("rid").isNull()).withColumn("reason", F.lit("null_id"))
    return with_id.join(repeated, key, "left_anti"), rejected.unionByName(without_id)


def apply_exports(batch: DataFrame, root: str) -> int:
    """Merge the exports in ``batch`` (raw export rows) into the table under ``root``."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    table_path, ledger_path = f"{root}/responses", f"{root}/ledger"
    rows = with_export_date(batch).where(F.col("export_date").isNotNull())
    fresh = new_loads(rows, read_or_empty(spark, ledger_path, _LEDGER), EXPORT_KEY).checkpoint(
        eager=True
    )
    valid, rejected = split_valid(fresh)
    (
        rejected.select("survey", "file_name", "response_id", "data_invio", "answers", "reason")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("survey", "file_name").parquet(f"{root}/quarantine")
    )
    order = F.struct("export_date", "file_name")
    incoming = valid.groupBy("survey", "rid").agg(
        F.max_by(
            F.struct("data_invio",
                     F.transform("answers", lambda a: a["answer"]).alias("answers"),
                     "export_date", "file_name"),
            order,
        ).alias("new"),
        F.min("export_date").alias("new_first"),
    )
    touched = incoming.select("survey").distinct()
    old = read_or_empty(spark, table_path, _TABLE).join(touched, "survey", "left_semi")
    joined = old.withColumnRenamed("response_id", "rid").join(
        incoming, ["survey", "rid"], "full_outer"
    )
    newer = F.col("new").isNotNull() & (
        F.col("last_export").isNull()
        | (F.struct(F.col("new.export_date"), F.col("new.file_name"))
           > F.struct(F.col("last_export"), F.col("_last_file")))
    )

    def pick(new_col: str, old_col: str):
        return F.when(newer, F.col(f"new.{new_col}")).otherwise(F.col(old_col))

    merged = joined.select(
        F.col("rid").alias("response_id"),
        pick("data_invio", "data_invio").alias("data_invio"),
        pick("answers", "answers").alias("answers"),
        F.least("first_export", "new_first").alias("first_export"),
        pick("export_date", "last_export").alias("last_export"),
        pick("file_name", "_last_file").alias("_last_file"),
        "survey",
    )
    overwrite_partitions(merged, table_path, ["survey"])
    applied = fresh.select(*EXPORT_KEY).distinct()
    record_loads(applied, ledger_path)
    return applied.count()


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """The maintained response table."""
    t = read_or_empty(spark, f"{root}/responses", _TABLE)
    return t.select("survey", "response_id", "data_invio", "answers", "first_export", "last_export")


def survey_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every export in date order and return the table.

    The backlog, all exports but each survey's last, goes in as one update: for every response, the latest export in it
    wins. The last exports follow as a second one. They are then offered once more, which the ledger skips.
    """
    rows = read_table(spark, data_dir, "survey_exports")
    root = run_dir(spark, "survey_latest_merge")
    ensure_checkpoint_dir(spark)
    # one row per export
    catalog = export_catalog(with_export_date(rows), require_ids=False).select(*EXPORT_KEY, "is_last").checkpoint()
    for exports in (catalog.where("not is_last"), catalog.where("is_last"), catalog.where("is_last")):
        apply_exports(rows.join(exports, EXPORT_KEY, "left_semi"), root)
    return read_responses(spark, root)

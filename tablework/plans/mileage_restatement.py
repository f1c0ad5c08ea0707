"""How late readings restate the fleet's monthly distance.

The distance known at the end of a load month follows from all readings loaded by then. Instead
of computing the whole history anew for every load month, only the changes that each load makes to
the daily increments are added up: those of the days it holds and of the days right after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.numbers import parse_decimal_comma
from tablework.operators.counters import DAY_KEYS, SERIES_KEYS
from tablework.operators.versions import increments_by_load
from tablework.plans.mileage_versions import measures_by_load
from tablework.sources.tables import MEASURES, read_table


def restatements(readings: DataFrame) -> DataFrame:
    """Per load month and file month: readings and distance known by then, and the change in it."""
    load = F.unix_date(F.trunc("loaded_at", "month")).alias("load")
    sums = readings.groupBy(*DAY_KEYS, load).agg(*[F.sum(parse_decimal_comma(m)).alias(m) for m in MEASURES])
    counters = measures_by_load(sums).select(*SERIES_KEYS, "day", "load", "Km_tot")
    changes = increments_by_load(counters, SERIES_KEYS, "Km_tot")
    month = F.trunc(F.date_from_unix_date("day"), "month").alias("month")
    km = changes.groupBy("load", month).agg(F.sum("change").alias("_km"))
    counts = readings.groupBy(load, F.trunc("di_datafile", "month").alias("month")).agg(
        F.count("*").alias("_readings")
    )

    # From here on there is at most one row per load month and file month.
    first = counts.groupBy("month").agg(F.min("load").alias("_first"))
    loads = counts.select("load").distinct()
    grid = first.join(loads, F.col("load") >= F.col("_first"))
    by_month = Window.partitionBy("month").orderBy("load")
    added = F.coalesce("_km", F.lit(0))
    return (
        grid.join(counts, ["load", "month"], "left")
        .join(km, ["load", "month"], "left")
        .select(
            F.last_day(F.date_from_unix_date("load")).alias("known_at"),
            "month",
            F.sum(F.coalesce("_readings", F.lit(0))).over(by_month).alias("readings"),
            F.sum(added).over(by_month).cast("double").alias("km"),
            F.when(F.col("load") > F.col("_first"), added.cast("double")).alias("change"),
        )
    )


def km_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's fleet distance as it was known at the end of every load month."""
    return restatements(read_table(spark, data_dir, "vehicle_km_readings"))

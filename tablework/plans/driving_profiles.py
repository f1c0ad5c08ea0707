"""Driving profiles: vehicles grouped by how their distance splits over the ten measures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.counters import SERIES_KEYS
from tablework.plans.mileage import KM_COLUMNS, subtotals_exact
from tablework.session import ensure_checkpoint_dir
from tablework.sources.tables import read_table


def distance_shares(readings: DataFrame) -> DataFrame:
    """Each series' latest daily measures as shares of their total; series without distance drop out."""
    latest = subtotals_exact(readings).groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct("Km_tot", *KM_COLUMNS), "di_datafile").alias("_day")
    )
    total = F.col("_day.Km_tot").cast("double")
    shares = F.array(*[F.col(f"_day.{c}").cast("double") / total for c in KM_COLUMNS])
    return latest.where(F.col("_day.Km_tot") > 0).select(*SERIES_KEYS, shares.alias("shares"))


def group_by_shares(vehicles: DataFrame, profiles: int = 6, starts: int = 10) -> DataFrame:
    """Replace ``shares`` by ``profile``, numbered by falling size, and the ``distance`` to its mean.

    K-means runs from several random starts and the grouping with the smallest squared distances
    is kept, since a single start can end in a poor one. Equal vectors are one weighted point.
    """
    ensure_checkpoint_dir(vehicles.sparkSession)
    vehicles = vehicles.checkpoint()
    points = (
        vehicles.groupBy("shares").agg(F.count("*").cast("double").alias("weight"))
        .withColumn("features", array_to_vector("shares")).checkpoint()
    )
    if points.count() <= profiles:
        assigned = points.withColumn("prediction", F.monotonically_increasing_id())
    else:
        # with as many steps as profiles, the first centres are never fewer than these
        fits = [
            KMeans(k=profiles, seed=seed, initSteps=profiles, maxIter=100, tol=1e-5, weightCol="weight").fit(points)
            for seed in range(starts)
        ]
        assigned = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    grouped = vehicles.join(assigned.select("shares", "prediction"), "shares").checkpoint()

    # One row per profile: its number and mean shares.
    size = len(KM_COLUMNS)
    means = grouped.groupBy("prediction").agg(
        F.count("*").alias("n"), F.array(*[F.avg(F.col("shares")[i]) for i in range(size)]).alias("mean")
    )
    order = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "prediction", "mean")))
    numbered = means.agg(order.alias("p")).select(F.posexplode("p").alias("at", "p")).select(
        "p.prediction", "p.mean", (F.col("at") + 1).alias("profile")
    )
    squares = F.zip_with("shares", "mean", lambda x, m: (x - m) * (x - m))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x))
    return grouped.join(F.broadcast(numbered), "prediction").select(
        *SERIES_KEYS, "profile", distance.alias("distance")
    )


def driving_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six driving profiles by the split of distance over zones, road classes and eco mode."""
    return group_by_shares(distance_shares(read_table(spark, data_dir, "vehicle_km_readings")))

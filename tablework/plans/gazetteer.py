"""Merge gazetteer listings of the same city, so that later lookups match once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.text import with_normalized
from tablework.session import ensure_checkpoint_dir, run_dir
from tablework.sources.tables import read_table

EARTH_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_KM)


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance on a sphere with the Earth's mean radius."""
    half = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    across = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(F.radians(lng_b - lng_a) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half + across, F.lit(1.0))))


def _links(listings: DataFrame, most_km: float) -> DataFrame:
    """Pairs of listings with the same name at most ``most_km`` apart, each pair once.

    Only listings in the same or the next band of latitude are compared; a band is a little wider than that distance.
    """
    band = F.floor(F.col("lat") / (1.001 * most_km / KM_PER_DEGREE)).cast("long")
    a = listings.select("name", "land", band.alias("band"), F.struct("city_id", "lat", "lng").alias("a"))
    b = listings.select("name", "land", F.explode(F.array(band, band + 1)).alias("band"), band.alias("own"), F.struct("city_id", "lat", "lng").alias("b"))
    near = a.join(b, ["name", "land", "band"]).where((F.col("own") < F.col("band")) | (F.col("a.city_id") < F.col("b.city_id")))
    close = distance_km(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng")) <= most_km
    return near.where(close).select(F.col("a.city_id").alias("x"), F.col("b.city_id").alias("y"))


def merge_listings(cities: DataFrame, most_km: float = 100) -> DataFrame:
    """The smallest listing, ``master_id``, of every listing's city, how many it has and how far away it lies.

    Listings with the same name and country, ignoring case, spacing and accents, are one city if they lie at most ``most_km``
    apart, or a chain of such listings joins them. Rows with equal ids are copies of one listing.
    """
    ensure_checkpoint_dir(cities.sparkSession)
    once = cities.groupBy("city_id").agg(F.min(F.struct("city_ascii", "country", "lat", "lng")).alias("c")).select("city_id", "c.*")
    listings = with_normalized(once, {"name": "city_ascii", "land": "country"}).select("city_id", "name", "land", "lat", "lng").checkpoint()
    links = _links(listings, most_km)
    both = links.union(links.select("y", "x")).toDF("city_id", "next").checkpoint()
    masters = listings.select("city_id", F.col("city_id").alias("master_id"))
    while True:
        # the smallest master among the neighbours, then that master's own
        offers = both.join(masters.withColumnRenamed("city_id", "next"), "next").groupBy("city_id").agg(F.min("master_id").alias("near"))
        nearer = masters.join(offers, "city_id", "left").select("city_id", "master_id", F.least("master_id", "near").alias("new"))
        jump = masters.select(F.col("city_id").alias("new"), F.col("master_id").alias("further"))
        moved = nearer.join(jump, "new").select("city_id", "master_id", F.least("new", "further").alias("new")).checkpoint()
        masters = moved.select("city_id", F.col("new").alias("master_id"))
        if moved.where("new <> master_id").isEmpty():
            break
    at = listings.select("city_id", "lat", "lng")
    of = at.toDF("master_id", "_lat", "_lng")
    return masters.join(at, "city_id").join(of, "master_id").select(
        "city_id", "master_id", F.count("*").over(Window.partitionBy("master_id")).alias("listings"),
        distance_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")).alias("km_to_master"))


def gazetteer_merge(spark: SparkSession, data_dir: str, most_km: float = 100) -> DataFrame:
    """Map every gazetteer listing to its city's master listing, and write the gazetteer with each city once."""
    cities, root = read_table(spark, data_dir, "world_cities"), run_dir(spark, "gazetteer_merge")
    merge_listings(cities, most_km).write.parquet(f"{root}/masters")
    merged = spark.read.parquet(f"{root}/masters")
    masters = merged.where("city_id = master_id").select("city_id")
    cities.join(masters, "city_id", "left_semi").dropDuplicates(["city_id"]).write.parquet(f"{root}/gazetteer")
    return merged

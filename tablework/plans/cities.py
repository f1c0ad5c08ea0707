"""City jobs: enrich city mentions from a gazetteer and report what does not match.

``cities`` holds free-text city mentions with a country; ``world_cities`` is a gazetteer with
coordinates and a capital class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import with_normalized
from tablework.operators.reconcile import fill_sentinels, miss_rate
from tablework.operators.spelling import close_spellings
from tablework.sources.files import EXACT_CSV, EXACT_CSV_READ
from tablework.sources.tables import read_table
from tablework.session import ensure_checkpoint_dir, run_dir

# Markers for a mention without a capital-city match.
TEXT_MISS = "Error"
COORD_MISS = -1.0


def enrich_with_capitals(cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct mentions with the coordinates of capital cities of the same name and country.

    A mention can match several gazetteer rows; a mention without a match keeps one row whose
    lookup fields are the miss markers, and every null text becomes ``Error``.
    """
    base = cities.select("name", "country").distinct()
    lookup = (
        gazetteer.where(F.col("capital") == "primary")
        .select("city_ascii", F.col("country").alias("_country"), "lat", "lng", "capital")
        .distinct()
    )
    joined = base.join(
        lookup,
        (base["name"] == lookup["city_ascii"]) & (base["country"] == lookup["_country"]),
        "left",
    ).select(F.col("name").alias("city"), "country", "city_ascii", "lat", "lng", "capital")
    return fill_sentinels(
        joined,
        {"city": TEXT_MISS, "country": TEXT_MISS, "city_ascii": TEXT_MISS,
         "lat": COORD_MISS, "lng": COORD_MISS, "capital": TEXT_MISS},
    )


def city_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich distinct city mentions with capital-city coordinates, marking misses."""
    return enrich_with_capitals(
        read_table(spark, data_dir, "cities"), read_table(spark, data_dir, "world_cities")
    )


def city_miss_rate(enriched: DataFrame) -> DataFrame:
    is_miss = (F.col("lat") == COORD_MISS) & (F.col("lng") == COORD_MISS)
    return miss_rate(enriched, "country", is_miss)


def city_miss_rate_report(
    spark: SparkSession, data_dir: str, mode: str = "errorifexists", folder: str | None = None
) -> DataFrame:
    """Misses per country over the enriched list, written as a CSV report with a header."""
    report = city_miss_rate(city_enrichment(spark, data_dir))
    path = folder or f"{run_dir(spark, 'city_miss_rate_report')}/report"
    report.write.mode(mode).options(**EXACT_CSV).csv(path)
    return spark.read.schema(report.schema).options(**EXACT_CSV_READ).csv(path)


def city_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer cities listed with more than one location in the same country."""
    gaz = read_table(spark, data_dir, "world_cities")
    groups = gaz.groupBy("city_ascii", "country").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("lat", "lng").alias("n_locations"),
        F.array_sort(F.collect_set("city_id")).alias("city_ids"),
    )
    return groups.where(F.col("n_locations") > 1)


def match_normalized(cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match mentions to gazetteer rows ignoring case, spacing and accents.

    Each distinct text is normalised once; a gazetteer row offers both its ASCII and its
    local name.
    """
    pairs = (
        cities.where(F.col("name").isNotNull() & F.col("country").isNotNull())
        .select("name", "country")
        .distinct()
    )
    base = with_normalized(pairs, {"_n": "name", "_c": "country"})
    names = (
        with_normalized(gazetteer.select("city_id", "city_ascii", "city", "country"),
                        {"_a": "city_ascii", "_l": "city", "_c": "country"})
        .select("city_id", F.explode(F.array("_a", "_l")).alias("_n"), "_c")
        .distinct()
    )
    joined = base.join(names, ["_n", "_c"], "left")
    return joined.groupBy("name", "country").agg(
        F.count_distinct("city_id").alias("n_matches"), F.min("city_id").alias("min_city_id")
    )


def city_match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match city mentions to the gazetteer ignoring case, spacing and accents."""
    return match_normalized(
        read_table(spark, data_dir, "cities"), read_table(spark, data_dir, "world_cities")
    )


def explain_misses(cities: DataFrame, gazetteer: DataFrame, max_edits: int = 2) -> DataFrame:
    """Why the gazetteer lacks a mention in its country, with a suggested correction.

    A name that the gazetteer lists elsewhere is in the ``other_country`` suggested. Otherwise it is
    ``misspelt`` if names of its own country are at most ``max_edits`` edits away, the closest being
    the candidates, and else ``unknown``. Case, spacing and accents make no difference. Of several
    candidates the first by code points is suggested.
    """
    ensure_checkpoint_dir(cities.sparkSession)
    missed = match_normalized(cities, gazetteer).where(F.col("n_matches") == 0).select("name", "country")
    misses = with_normalized(missed, {"_n": "name", "_c": "country"}).checkpoint()
    listed = (
        with_normalized(gazetteer.select("city_ascii", "city", "country").distinct(),
                        {"_a": "city_ascii", "_l": "city", "_c": "country"})
        .select(F.explode(F.array("_a", "_l")).alias("_listed"), "_c")
        .where(F.col("_listed").isNotNull()).distinct().checkpoint()
    )
    countries = listed.groupBy(F.col("_listed").alias("_n")).agg(
        F.min("_c").alias("_country"), F.count("*").alias("_countries")
    )
    names = misses.select("_n", "_c").distinct().join(countries, "_n", "left").checkpoint()
    close = close_spellings(
        names.where(F.col("_countries").isNull()).select("_n", "_c"), listed, "_n", "_listed", "_c",
        max_edits,
    )
    # of the candidates per number of edits, those with the fewest
    closest = (
        close.groupBy("_n", "_c", "edits")
        .agg(F.min("_listed").alias("_name"), F.count("*").alias("_names"))
        .groupBy("_n", "_c").agg(F.min(F.struct("edits", "_name", "_names")).alias("_best"))
    )
    cause = (
        F.when(F.col("_countries").isNotNull(), "other_country")
        .when(F.col("_best").isNotNull(), "misspelt")
        .otherwise("unknown")
    )
    explained = names.join(closest, ["_n", "_c"], "left")
    return misses.join(explained, ["_n", "_c"]).select(
        "name", "country", cause.alias("cause"),
        F.coalesce("_country", "_best._name").alias("suggestion"),
        F.coalesce("_countries", "_best._names", F.lit(0)).alias("n_candidates"),
        F.col("_best.edits").alias("edits"),
    )


def city_mention_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of the same city mention that differ only in case, spacing or accents.

    Mentions with both name and country are grouped by their normalised pair; groups written
    in more than one way are listed with their distinct spellings (sorted) and the number of
    mentions, repeats included. Each distinct spelling is normalised once.
    """
    mentions = read_table(spark, data_dir, "cities").where(
        F.col("name").isNotNull() & F.col("country").isNotNull()
    )
    counted = mentions.groupBy("name", "country").agg(F.count("*").alias("_n"))
    spellings = with_normalized(
        counted, {"normalized_name": "name", "normalized_country": "country"}
    )
    groups = spellings.groupBy("normalized_name", "normalized_country").agg(
        F.count("*").alias("variants"),
        F.sum("_n").alias("mentions"),
        F.array_sort(F.collect_list(F.struct("name", "country"))).alias("spellings"),
    )
    return groups.where(F.col("variants") > 1)

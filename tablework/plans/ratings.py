"""Attack and defence of countries, rated from the scores of all their matches at once.

A side is expected to score its attack times the other side's defence. The ratings under which every country's
expected goals equal its real ones depend on each other, so they are found in rounds: attacks from the opponents'
defences, then defences from the opponents' attacks. Doubling all attacks and halving all defences would hardly change
the expected goals, and rounds are slow to settle that. So after each round both are brought to the same sum, in every
group of countries that are linked through matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import ensure_checkpoint_dir
from tablework.sources.tables import read_table


def _rate(meetings: DataFrame, opponents: DataFrame, goals: str, rating: str, group: str) -> DataFrame:
    """Each country's ``rating`` from its ``goals`` and its opponents' ``value``; its group is the least of theirs."""
    met = meetings.join(opponents, "opponent").groupBy("country").agg(
        F.sum("matches").alias("matches"), F.sum(goals).alias(goals),
        F.sum(F.col("matches") * F.col("value")).alias("faced"), F.min("group").alias(group))
    # one goal more on both sides stands for a draw with an average opponent
    return met.withColumn(rating, (1 + F.col(goals)) / (1 + F.col("faced"))).drop("faced")


def _as_opponents(ratings: DataFrame, rating: str | Column, group: str) -> DataFrame:
    rating = F.col(rating) if isinstance(rating, str) else rating
    return ratings.select(F.col("country").alias("opponent"), rating.alias("value"), F.col(group).alias("group"))


def goal_strengths(matches: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """``country``, ``matches``, ``goals_for``, ``goals_against``, ``attack`` and ``defence`` (low is good).

    Counts matches between two different countries with both scores known and not negative. Rounds go on until no
    rating changes by more than the share ``tolerance``. Each is a join of the distinct pairs of opponents.
    """
    ensure_checkpoint_dir(matches.sparkSession)
    sides = F.array(*(
        F.struct(F.col(a).alias("country"), F.col(b).alias("opponent"), F.col(x).alias("goals_for"), F.col(y).alias("goals_against"))
        for a, b, x, y in (("home", "away", "h_score", "a_score"), ("away", "home", "a_score", "h_score"))))
    meetings = (
        matches.where("h_score >= 0 and a_score >= 0 and home != away").select(F.inline(sides))
        .groupBy("country", "opponent").agg(
            F.count("*").alias("matches"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"))
        .checkpoint()
    )
    ratings = meetings.select("country").distinct().select(
        "country", F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence"), F.col("country").alias("defence_group"))
    while True:
        attacks = _rate(meetings, _as_opponents(ratings, "defence", "defence_group"), "goals_for", "attack", "attack_group")
        defences = _rate(meetings, _as_opponents(attacks, "attack", "attack_group"), "goals_against", "defence", "defence_group")
        both = attacks.join(defences.drop("matches"), "country")
        sums = both.select(F.inline(F.array(
            F.struct(F.col("attack_group").alias("group"), F.col("attack").alias("a"), F.lit(0.0).alias("d")),
            F.struct(F.col("defence_group").alias("group"), F.lit(0.0).alias("a"), F.col("defence").alias("d")))))
        # a group that isn't complete yet can lack one of the two
        scale = F.when((F.sum("a") > 0) & (F.sum("d") > 0), F.sqrt(F.sum("d") / F.sum("a"))).otherwise(1.0)
        scales = sums.groupBy("group").agg(scale.alias("scale"))
        before = ratings.select("country", *(F.col(c).alias(f"_{c}") for c in ("attack", "defence", "defence_group")))
        now = (
            both.join(scales.toDF("attack_group", "up"), "attack_group").join(scales.toDF("defence_group", "down"), "defence_group")
            .withColumns({"attack": F.col("attack") * F.col("up"), "defence": F.col("defence") / F.col("down")})
            .join(before, "country").withColumn("change", F.when(F.col("defence_group") != F.col("_defence_group"), 1.0).otherwise(F.greatest(
                F.abs(F.col("attack") / F.col("_attack") - 1), F.abs(F.col("defence") / F.col("_defence") - 1))))
            .checkpoint()
        )
        ratings = now.select("country", "matches", "goals_for", "goals_against", "attack", "defence", "defence_group")
        if (now.agg(F.max("change")).first()[0] or 0.0) <= tolerance:
            return ratings.drop("defence_group")


def country_goal_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack and defence of every country, allowing for the strength of its opponents."""
    return goal_strengths(read_table(spark, data_dir, "matches"))

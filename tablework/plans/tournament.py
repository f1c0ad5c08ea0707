"""Football tournament jobs over five tables: countries, players, lineups, matches and events.

``lineups`` is by far the largest table; jobs reduce it to the keys they need (distinct ids,
existence flags) before joining, so the fan-out of lineups x events is never materialised
unless the output itself is that fan-out.

Files of ids compress so well that Spark takes millions of lineups for a small table, which it would
gather on the driver and send whole to every executor. So joins on match and player ids have the hint
``merge``, by which both sides are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.dates import birth_year
from tablework.operators.ranking import top_k_with_ties
from tablework.sources.files import EXACT_CSV, EXACT_CSV_READ, csv_tables, write_checked
from tablework.sources.tables import SCHEMAS, read_table
from tablework.session import run_dir

GOALS = ["goal", "penalty"]


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- the six standard reports


def countries_with_gaps_of(
    countries: DataFrame, players: DataFrame, lineups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Countries with some path country -> player -> lineup -> match ending without an edition.

    A path ends without an edition when the country has no player, a player has no lineup, a
    lineup's match is missing, or the match has no edition. Instead of following every path, one
    pass over the lineups tells for each player whether any match lacks an edition, and each step
    up keeps one such flag per key.
    """
    editions = matches.select("match_id", F.col("world_cup").isNull().alias("gap")).hint("merge")
    gap = F.bool_or(F.coalesce("gap", F.lit(True))).alias("gap")
    by_player = lineups.select("match_id", "player_id").join(editions, "match_id", "left").groupBy("player_id").agg(gap)
    by_country = players.select("player_id", "country").join(by_player, "player_id", "left").groupBy("country").agg(gap)
    flagged = countries.select("country").distinct().join(by_country, "country", "left")
    return flagged.where(F.coalesce("gap", F.lit(True))).select("country")


def countries_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries from which some path through players, lineups and matches reaches no edition."""
    return countries_with_gaps_of(
        _t(spark, data_dir, "countries"), _t(spark, data_dir, "players"),
        _t(spark, data_dir, "lineups"), _t(spark, data_dir, "matches"),
    )


def missing_periods(df: DataFrame, column: str, step: int, out: str) -> DataFrame:
    """Values ``lo, lo + step, ... <= hi`` of a regular series that no row has.

    The bounds come from one aggregate; the generated series is bounded by ``(hi - lo) /
    step``, not by the row count. Newest first.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias(out)).distinct()
    bounds = values.agg(F.min(out).alias("lo"), F.max(out).alias("hi"))
    series = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.lit(step))).alias(out)
    )
    return series.join(values, out, "left_anti").orderBy(F.desc(out))


def missing_tournament_years(spark: SparkSession, data_dir: str, step: int = 4) -> DataFrame:
    """Years of the regular four-year series that no match has."""
    return missing_periods(_t(spark, data_dir, "matches"), "year", step, "missing_year")


def own_goals_of(matches: DataFrame, events: DataFrame, event_type: str = "owngoal") -> DataFrame:
    picked = events.where(F.col("event_type") == event_type).select("match_id")
    return (
        picked.join(matches.select("match_id", "year", "host").hint("merge"), "match_id")
        .groupBy("year", "host")
        .agg(F.count("*").alias("num_tot_autogoal"))
        .orderBy(F.desc("num_tot_autogoal"))
    )


def own_goals_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own goals per tournament year and host, largest first."""
    return own_goals_of(_t(spark, data_dir, "matches"), _t(spark, data_dir, "match_events"))


def goals_conceded_of(
    countries: DataFrame, players: DataFrame, lineups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Goals conceded per goalkeeper over the matches whose lineups list the keeper.

    Identical (keeper, teams, score) rows count once, and the conceded side is the away score
    when the keeper's country is the home team, else the home score.
    """
    keepers = players.where(F.col("position") == "GK").select(
        "player_id", "player_name", "dob", "country"
    )
    rows = (
        keepers.join(countries.select("country", "continent"), "country")
        .join(lineups.select("player_id", "match_id").hint("merge"), "player_id")
        .join(matches.select("match_id", "home", "away", "h_score", "a_score").hint("merge"), "match_id")
        .select("player_id", "player_name", "dob", "country", "continent",
                "home", "away", "h_score", "a_score")
        .dropna()
        .distinct()
    )
    conceded = F.when(F.col("country") == F.col("home"), F.col("a_score")).otherwise(
        F.col("h_score")
    )
    return (
        rows.groupBy("player_id", "player_name", "dob", "country", "continent")
        .agg(F.sum(conceded).alias("numero_gol_subiti"))
        .orderBy(F.desc("numero_gol_subiti"))
    )


def goals_conceded_by_keeper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals conceded by each goalkeeper, largest first."""
    return goals_conceded_of(
        _t(spark, data_dir, "countries"), _t(spark, data_dir, "players"),
        _t(spark, data_dir, "lineups"), _t(spark, data_dir, "matches"),
    )


def final_scorers_of(
    players: DataFrame,
    events: DataFrame,
    lineups: DataFrame,
    matches: DataFrame,
    as_of_year: int = 2022,
) -> DataFrame:
    """Scorers in finals their country did not lose, with age at the match and in ``as_of_year``.

    The final must list a home substitute (any player); the scorer need not be one. A semi
    join on lineups keeps this from multiplying rows.
    """
    finals = matches.where(F.col("phase") == "Final").select(
        "match_id", "phase", "year", "home", "away", "h_score", "a_score"
    )
    home_subs = lineups.where(
        (F.col("team") == "home") & (F.col("lineups_type") == "sub")
    ).select("match_id")
    goals = events.where(F.col("event_type") == "goal").select("player_id", "match_id")
    rows = (
        goals.join(finals.hint("merge"), "match_id")
        .join(home_subs.distinct().hint("merge"), "match_id", "left_semi")
        .join(players.select("player_id", "player_name", "dob", "country").hint("merge"), "player_id")
        .dropna()
        .select("player_id", "player_name", "dob", "country", "match_id", "phase", "year",
                "home", "away", "h_score", "a_score")
        .distinct()
    )
    c, h, a = F.col("country"), F.col("h_score"), F.col("a_score")
    esito = (
        F.when(((c == F.col("home")) & (h > a)) | ((c == F.col("away")) & (h < a)), "Vittoria")
        .when(h == a, "Righori")
        .otherwise("Sconfitta")
    )
    born = birth_year("dob", strict=False)
    return (
        rows.withColumn("esito", esito)
        .where(F.col("esito") != "Sconfitta")
        .select(
            "country", "player_id", "player_name", F.lit("sub").alias("lineups_type"),
            "match_id", "phase",
            (F.col("year") - born).cast("int").alias("eta_gol"),
            (F.lit(as_of_year) - born).cast("int").alias("eta_attuale"),
            "esito",
        )
    )


def final_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who scored in a final their country did not lose, with their ages."""
    return final_scorers_of(
        _t(spark, data_dir, "players"), _t(spark, data_dir, "match_events"),
        _t(spark, data_dir, "lineups"), _t(spark, data_dir, "matches"),
    )


def scorer_keeper_pairs_of(players: DataFrame, lineups: DataFrame, events: DataFrame) -> DataFrame:
    """Pair each scorer with the beaten keeper in one join on the match.

    Goals and penalties pair with the other side's starting keeper, own goals with the
    scorer's own side's keeper; other events find no partner and drop out.
    """
    p = players.select("player_id", "player_name", "position").hint("merge")
    scoring = (
        events.where(F.col("event_type").isin(*GOALS, "owngoal"))
        .select("player_id", "match_id", F.col("event_type").alias("goal_type"))
        .distinct()
    )
    scorers = (
        scoring.join(lineups.select("player_id", "match_id", "team", "lineups_type").hint("merge"),
                     ["player_id", "match_id"])
        .join(p, "player_id")
        .select("player_id", "player_name", "position", "lineups_type", "goal_type", "team",
                "match_id")
        .dropna()
        .distinct()
    )
    keepers = (
        p.where(F.col("position") == "GK")
        .join(lineups.where(F.col("lineups_type") == "starting")
              .select("player_id", "match_id", "team"), "player_id")
        .select(
            F.col("player_id").alias("GK_id"), F.col("player_name").alias("GK_name"),
            F.col("position").alias("GK"), F.col("team").alias("teams"),
            F.col("match_id").alias("id_match"),
        )
        .dropna()
        .distinct()
    )
    same_side = F.col("teams") == F.col("team")
    pairs = scorers.join(
        keepers,
        (scorers["match_id"] == keepers["id_match"])
        & F.when(F.col("goal_type") == "owngoal", same_side).otherwise(~same_side),
    )
    return pairs.distinct()


def scorer_keeper_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorer paired with the goalkeeper beaten."""
    return scorer_keeper_pairs_of(
        _t(spark, data_dir, "players"), _t(spark, data_dir, "lineups"),
        _t(spark, data_dir, "match_events"),
    )


REPORTS = [
    (1, "countries_with_gaps",
     lambda t: countries_with_gaps_of(t["countries"], t["players"], t["lineups"], t["matches"])),
    (2, "missing_tournament_years",
     lambda t: missing_periods(t["matches"], "year", 4, "missing_year")),
    (3, "own_goals_per_edition", lambda t: own_goals_of(t["matches"], t["match_events"])),
    (4, "goals_conceded_by_keeper",
     lambda t: goals_conceded_of(t["countries"], t["players"], t["lineups"], t["matches"])),
    (5, "final_scorers",
     lambda t: final_scorers_of(t["players"], t["match_events"], t["lineups"], t["matches"])),
    (6, "scorer_keeper_pairs",
     lambda t: scorer_keeper_pairs_of(t["players"], t["lineups"], t["match_events"])),
]
TOURNAMENT_TABLES = ["countries", "players", "lineups", "matches", "match_events"]


def write_reports(
    tables: dict[str, DataFrame], out_dir: str, overwrite: bool = False
) -> DataFrame:
    """Write the six reports to numbered CSV folders and return a manifest of rows written.

    Without ``overwrite`` an existing report folder is kept as it is (save mode ``ignore``);
    the manifest counts what each folder holds afterwards.
    """
    spark = next(iter(tables.values())).sparkSession
    mode = "overwrite" if overwrite else "ignore"
    counts = []
    for number, name, build in REPORTS:
        path = f"{out_dir}/report_{number}"
        build(tables).write.mode(mode).options(**EXACT_CSV).csv(path)
        written = spark.read.options(**EXACT_CSV_READ).csv(path)
        counts.append(
            written.agg(F.count("*").alias("row_count")).select(
                F.lit(number).alias("report"), F.lit(name).alias("report_name"), "row_count"
            )
        )
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    return manifest


def tournament_reports(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """Load the five tables by name and write the six standard reports to numbered folders."""
    for name in TOURNAMENT_TABLES:
        _t(spark, data_dir, name).createOrReplaceTempView(name)
    tables = {name: spark.table(name) for name in TOURNAMENT_TABLES}
    return write_reports(tables, run_dir(spark, "tournament_reports"), overwrite)


def reports_from_folder(
    spark: SparkSession, folder: str, out_dir: str, overwrite: bool = False
) -> DataFrame:
    """From a folder of CSV files, one per table, to the six reports in numbered folders.

    Reports that ``out_dir`` holds already stay as they are unless ``overwrite`` is set. Returns
    the rows of all reports as they were written: ``report``, ``report_name`` and the ``fields`` as
    text.
    """
    tables = csv_tables(
        spark, folder, schemas={t: SCHEMAS[t] for t in TOURNAMENT_TABLES}, options=EXACT_CSV_READ
    )
    write_reports(tables, out_dir, overwrite)
    rows = []
    for number, name, _ in REPORTS:
        written = spark.read.options(**EXACT_CSV_READ).csv(f"{out_dir}/report_{number}")
        rows.append(written.select(
            F.lit(number).alias("report"), F.lit(name).alias("report_name"),
            F.array(*written.columns).cast("array<string>").alias("fields"),
        ))
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- further reports


def _sides(matches: DataFrame) -> DataFrame:
    """Each scored match as two rows, one per side: country, own and other score."""
    sides = F.array(
        F.struct(F.col("home").alias("country"), F.col("h_score").alias("goals_for"),
                 F.col("a_score").alias("goals_against")),
        F.struct(F.col("away").alias("country"), F.col("a_score").alias("goals_for"),
                 F.col("h_score").alias("goals_against")),
    )
    return matches.select("match_id", "world_cup", "year", F.inline(sides))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, won, drawn, lost and goals per edition and country."""
    m = _t(spark, data_dir, "matches").where(
        F.col("world_cup").isNotNull() & F.col("h_score").isNotNull() & F.col("a_score").isNotNull()
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return _sides(m).groupBy("world_cup", "year", "country").agg(
        F.count("*").alias("played"),
        F.count_if(gf > ga).alias("wins"),
        F.count_if(gf == ga).alias("draws"),
        F.count_if(gf < ga).alias("losses"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
    )


def top_scorers_per_edition(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best scorers of every edition (dense rank), ties included."""
    goals = _t(spark, data_dir, "match_events").where(F.col("event_type").isin(*GOALS))
    per_player = (
        goals.select("match_id", "player_id")
        .join(_t(spark, data_dir, "matches").where(F.col("world_cup").isNotNull())
              .select("match_id", "world_cup", "year").hint("merge"), "match_id")
        .groupBy("world_cup", "year", "player_id")
        .agg(F.count("*").alias("goals"))
        .join(_t(spark, data_dir, "players").select("player_id", "player_name").hint("merge"), "player_id")
    )
    top = top_k_with_ties(per_player, ["world_cup", "year"], "goals", k, dense=True)
    return top.select("world_cup", "year", "player_id", "player_name", "goals", "rank")


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches listed, starts, bench listings and span of years per player.

    Lineups are first reduced to one row per player and match (map-side combined), so repeated
    rows never count twice and no distinct-count expansion is needed.
    """
    per_match = (
        _t(spark, data_dir, "lineups")
        .groupBy("player_id", "match_id")
        .agg(
            F.max((F.col("lineups_type") == "starting").cast("int")).alias("_start"),
            F.max((F.col("lineups_type") == "sub").cast("int")).alias("_sub"),
        )
        .join(_t(spark, data_dir, "matches").select("match_id", "year").hint("merge"), "match_id", "left")
    )
    return per_match.groupBy("player_id").agg(
        F.count("*").alias("matches"),
        F.sum("_start").cast("bigint").alias("starts"),
        F.sum("_sub").cast("bigint").alias("subs"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of every pair of countries that met, the pair ordered by code points."""
    m = _t(spark, data_dir, "matches").where(
        F.col("h_score").isNotNull() & F.col("a_score").isNotNull()
    )
    home_first = F.col("home") <= F.col("away")
    a_goals = F.when(home_first, F.col("h_score")).otherwise(F.col("a_score"))
    b_goals = F.when(home_first, F.col("a_score")).otherwise(F.col("h_score"))
    pairs = m.select(
        F.least("home", "away").alias("team_a"), F.greatest("home", "away").alias("team_b"),
        a_goals.alias("ga"), b_goals.alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("team_b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("bigint").alias("team_a_goals"),
        F.sum("gb").cast("bigint").alias("team_b_goals"),
    )


def host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each edition's host fared in that edition's scored matches."""
    m = _t(spark, data_dir, "matches")
    editions = m.where(F.col("world_cup").isNotNull()).select("world_cup", "year", "host").distinct()
    scored = m.where(F.col("h_score").isNotNull() & F.col("a_score").isNotNull()).select(
        F.col("world_cup").alias("_wc"), F.col("year").alias("_year"),
        "home", "away", "h_score", "a_score",
    )
    joined = editions.join(
        scored,
        (editions["world_cup"] == scored["_wc"]) & (editions["year"] == scored["_year"])
        & ((scored["home"] == editions["host"]) | (scored["away"] == editions["host"])),
        "left",
    )
    own = F.when(F.col("home") == F.col("host"), F.col("h_score")).otherwise(F.col("a_score"))
    other = F.when(F.col("home") == F.col("host"), F.col("a_score")).otherwise(F.col("h_score"))
    return joined.groupBy("world_cup", "year", "host").agg(
        F.count("_wc").alias("host_played"),
        F.count_if(own > other).alias("host_wins"),
        F.count_if(own == other).alias("host_draws"),
        F.count_if(own < other).alias("host_losses"),
    )


def continent_goals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals scored by the countries of each continent per tournament year."""
    m = _t(spark, data_dir, "matches")
    sides = F.array(
        F.struct(F.col("home").alias("country"), F.col("h_score").alias("score")),
        F.struct(F.col("away").alias("country"), F.col("a_score").alias("score")),
    )
    scored = m.select("match_id", "year", F.inline(sides)).where(F.col("score").isNotNull())
    continents = (
        _t(spark, data_dir, "countries").where(F.col("continent").isNotNull())
        .select("country", "continent").distinct()
    )
    return (
        scored.join(continents, "country")
        .groupBy("year", "continent")
        .agg(F.sum("score").cast("bigint").alias("goals"),
             F.count_distinct("match_id").alias("matches"))
    )


def keeper_clean_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches started and clean sheets kept by each goalkeeper."""
    keepers = _t(spark, data_dir, "players").where(F.col("position") == "GK").select(
        "player_id", "player_name"
    ).hint("merge")
    starts = (
        _t(spark, data_dir, "lineups").where(F.col("lineups_type") == "starting")
        .select("player_id", "match_id", "team").distinct()
        .join(keepers.select("player_id"), "player_id", "left_semi")
        .join(_t(spark, data_dir, "matches").select("match_id", "h_score", "a_score").hint("merge"), "match_id")
    )
    conceded = (
        F.when(F.col("team") == "home", F.col("a_score"))
        .when(F.col("team") == "away", F.col("h_score"))
    )
    per_start = starts.groupBy("player_id", "match_id").agg(
        F.max((conceded == 0).cast("int")).alias("_clean")
    )
    per_keeper = per_start.groupBy("player_id").agg(
        F.count("*").alias("starts"),
        F.count_if(F.col("_clean") == 1).alias("clean_sheets"),
    )
    return per_keeper.join(keepers, "player_id").select(
        "player_id", "player_name", "starts", "clean_sheets"
    )


def player_age_at_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of every listed player in the year of each match, from the text birth date."""
    pairs = _t(spark, data_dir, "lineups").select("player_id", "match_id").distinct()
    rows = pairs.join(_t(spark, data_dir, "matches").select("match_id", "year").hint("merge"), "match_id").join(
        _t(spark, data_dir, "players").select("player_id", "dob").hint("merge"), "player_id"
    )
    born = birth_year("dob", strict=True)
    return rows.select(
        "player_id", "match_id", "year", born.alias("birth_year"),
        (F.col("year") - born).cast("int").alias("age"),
    )


def flag_references(
    players: DataFrame, lineups: DataFrame, matches: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Lineups and events with ``reasons``: the references that point nowhere.

    Existence is tested against key-only sides (distinct ids), so each raw row is joined at
    most once per side.
    """
    match_ids = matches.select("match_id", F.lit(True).alias("_m")).hint("merge")
    player_ids = players.select("player_id", F.lit(True).alias("_p")).hint("merge")
    lineup_keys = lineups.select("match_id", "player_id").distinct().withColumn("_l", F.lit(True)).hint("merge")

    def reasons(*checks):
        return F.filter(F.array(*[F.when(c.isNull(), F.lit(r)) for c, r in checks]),
                        lambda x: x.isNotNull())

    lu = (
        lineups.join(match_ids, "match_id", "left").join(player_ids, "player_id", "left")
        .withColumn("reasons", reasons((F.col("_m"), "unknown_match"),
                                       (F.col("_p"), "unknown_player")))
        .select(*lineups.columns, "reasons")
    )
    ev = (
        events.join(match_ids, "match_id", "left").join(player_ids, "player_id", "left")
        .join(lineup_keys, ["match_id", "player_id"], "left")
        .withColumn("reasons", reasons((F.col("_m"), "unknown_match"),
                                       (F.col("_p"), "unknown_player"),
                                       (F.col("_l"), "no_lineup")))
        .select(*events.columns, "reasons")
    )
    return lu, ev


def tournament_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each table with its problem rows apart; return problem counts per ids and reason."""
    lu, ev = flag_references(
        _t(spark, data_dir, "players"), _t(spark, data_dir, "lineups"),
        _t(spark, data_dir, "matches"), _t(spark, data_dir, "match_events"),
    )
    out = run_dir(spark, "tournament_integrity_check")
    rejected = []
    for table, rows in {"lineups": lu, "match_events": ev}.items():
        _, bad = write_checked(rows, F.size("reasons") == 0, f"{out}/{table}")
        rejected.append(bad.select(F.lit(table).alias("source_table"), "match_id", "player_id", "reasons"))
    return (
        reduce(DataFrame.unionByName, rejected)
        .select("source_table", "match_id", "player_id", F.explode("reasons").alias("reason"))
        .groupBy("source_table", "match_id", "player_id", "reason")
        .agg(F.count("*").alias("n_rows"))
    )


def audit_scores(matches: DataFrame, events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Each match's recorded score beside the one its goal events give.

    Repeated events count once. The lineups name the side of an event's player; an event whose
    player they list on neither or both sides stays ``unassigned``. Own goals count for the other
    side. ``status`` is ``unknown`` without a recorded score, else ``equal`` or ``different``.
    """
    goals = events.where(F.col("event_type").isin(*GOALS, "owngoal")).distinct()
    sides = (
        lineups.where(F.col("team").isin("home", "away"))
        .groupBy("match_id", "player_id")
        .agg(F.min("team").alias("_side"), F.max("team").alias("_other"))
        .where(F.col("_side") == F.col("_other"))
        .hint("merge")
    )
    for_home = (F.col("_side") == "home") != (F.col("event_type") == "owngoal")
    counted = (
        goals.join(sides, ["match_id", "player_id"], "left")
        .groupBy("match_id")
        .agg(
            F.count_if(for_home).alias("h"),
            F.count_if(~for_home).alias("a"),
            F.count_if(F.col("_side").isNull()).alias("u"),
        )
    )
    h, a, u = (F.coalesce(c, F.lit(0)) for c in ("h", "a", "u"))
    equal = (h == F.col("h_score")) & (a == F.col("a_score"))
    status = (
        F.when(F.col("h_score").isNull() | F.col("a_score").isNull(), "unknown")
        .when(equal, "equal")
        .otherwise("different")
    )
    return matches.join(counted.hint("merge"), "match_id", "left").select(
        "match_id", "h_score", "a_score", h.alias("h_events"), a.alias("a_events"),
        u.alias("unassigned"), status.alias("status"),
    )


def match_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every match's score from its goal events and compare it with the recorded one."""
    return audit_scores(
        _t(spark, data_dir, "matches"), _t(spark, data_dir, "match_events"),
        _t(spark, data_dir, "lineups"),
    )


def goal_minute_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of goal minutes per match phase."""
    goals = _t(spark, data_dir, "match_events").where(
        F.col("event_type").isin(*GOALS) & F.col("minute").isNotNull()
    )
    rows = goals.select("match_id", "minute").join(
        _t(spark, data_dir, "matches").select("match_id", "phase").hint("merge"), "match_id"
    )
    q = F.percentile_approx("minute", [0.5, 0.9], accuracy)
    return rows.groupBy("phase").agg(F.count("*").alias("n_goals"), q.alias("q")).select(
        "phase", "n_goals", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )

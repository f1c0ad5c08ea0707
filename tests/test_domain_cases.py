"""Worked cases for registry, city, sheet, table-wide, tournament and survey jobs."""

import datetime as dt

from pyspark.sql import functions as F

from tablework.plans import cities, quality, registry, surveys, tournament
from tablework.sources.tables import BANDS, YEARS
from tests.brute import jvm_double_text
from tests.tables import write_tables


def owner(prov, f, m, kind="MOTOVEICOLO", day="2020-12-31"):
    return {"provincia": prov, "tipo_veicolo": kind, "femmine": f, "maschi": m,
            "data_riferimento": dt.date.fromisoformat(day)}


def registration(prov, total, kind="MOTOVEICOLO", day="2020-12-31", bands=None):
    row = {"tipo_veicolo": kind, "provincia": prov, "totale": total,
           "data_riferimento": dt.date.fromisoformat(day)}
    for b, v in zip(BANDS, bands or [None] * 8):
        row[f"fascia_anno_immatric_{b}"] = v
    return row


def test_registry_gap_counts_left_keys_only(spark):
    d = write_tables(spark, {
        "owner_counts": [owner("A", 10, 0), owner("B", 2, 3), owner("X", 1, 1, kind="AUTOBUS")],
        "registration_counts": [registration("A", 12), registration("C", 7)],
    })
    assert registry.registry_gap_report(spark, d).first()["totale_differenza"] == -3


def test_registry_gap_is_null_without_owner_keys(spark):
    d = write_tables(spark, {"owner_counts": [owner("A", 1, 1, kind="AUTOBUS")],
                             "registration_counts": [registration("A", 5)]})
    assert registry.registry_gap_report(spark, d).first()["totale_differenza"] is None


def test_registry_gap_by_key_keeps_one_sided_keys(spark):
    d = write_tables(spark, {
        "owner_counts": [owner("A", None, None), owner("B", 1, 2)],
        "registration_counts": [registration("A", 4), registration("C", 7)],
    })
    out = {r["provincia"]: (r["owners_total"], r["registrations_total"], r["difference"])
           for r in registry.registry_gap_by_key(spark, d).collect()}
    assert out == {"A": (0, 4, 4), "B": (3, None, None), "C": (None, 7, None)}


def test_band_validation_reasons(spark):
    d = write_tables(spark, {"registration_counts": [
        registration("A", 8, bands=[1] * 8), registration("B", 9, bands=[1] * 8),
        registration("C", 7, bands=[1] * 7 + [None]),
    ]})
    out = {r["provincia"]: (r["reason"], r["band_sum"])
           for r in registry.registry_band_validation(spark, d).collect()}
    assert out == {"B": ("total_mismatch", 8), "C": ("null_band", None)}


def test_band_shares_add_to_one(spark):
    d = write_tables(spark, {"registration_counts": [
        registration("A", 0, bands=[1, 1, 2, 0, 0, 0, 0, None]),
        registration("A", 0, bands=[1, 1, 2, 0, 0, 0, 0, 4]),
        registration("Z", 0, bands=[0] * 8),
    ]})
    rows = registry.registry_band_shares(spark, d).collect()
    a = {r["band"]: (r["registrations"], r["share"]) for r in rows if r["provincia"] == "A"}
    assert a["nonstorico"] == (2, 2 / 12) and a["oltre_70"] == (4, 4 / 12)
    assert abs(sum(s for _, s in a.values()) - 1) < 1e-12
    assert all(r["share"] is None for r in rows if r["provincia"] == "Z")


def test_city_enrichment_and_miss_rate(spark):
    d = write_tables(spark, {
        "cities": [{"name": "a", "country": "X"}, {"name": "a", "country": "X"},
                   {"name": "b", "country": "X"}, {"name": "c", "country": "Y"},
                   {"name": None, "country": "Y"}],
        "world_cities": [
            {"city_id": 1, "city": "a", "city_ascii": "a", "country": "X", "lat": 1.0, "lng": 2.0,
             "capital": "primary"},
            {"city_id": 2, "city": "a", "city_ascii": "a", "country": "X", "lat": 3.0, "lng": 4.0,
             "capital": "primary"},
            {"city_id": 3, "city": "c", "city_ascii": "c", "country": "Y", "lat": 5.0, "lng": 6.0,
             "capital": "primary"},
            {"city_id": 4, "city": "b", "city_ascii": "b", "country": "X", "lat": 7.0, "lng": 8.0,
             "capital": "admin"},
        ],
    })
    enriched = cities.city_enrichment(spark, d).collect()
    assert len(enriched) == 5
    assert {(r["city"], r["lat"]) for r in enriched if r["country"] == "X"} == {
        ("a", 1.0), ("a", 3.0), ("b", -1.0)}
    assert ("Error", "Error") in {(r["city"], r["capital"]) for r in enriched}
    rate = {r["country"]: (r["cnt_error_city"], r["prc_error_city"])
            for r in cities.city_miss_rate_report(spark, d).collect()}
    assert rate == {"X": (1, 100 / 3), "Y": (1, 50.0)}


def test_normalized_match_ignores_case_spacing_and_accents(spark):
    d = write_tables(spark, {
        "cities": [{"name": "  SÃO   paulo ", "country": "brazil"}, {"name": "Lima", "country": "Peru"},
                   {"name": None, "country": "Peru"}],
        "world_cities": [
            {"city_id": 9, "city": "São Paulo", "city_ascii": "Sao Paulo", "country": "Brazil",
             "lat": 0.0, "lng": 0.0},
            {"city_id": 7, "city": "Sao Paulo", "city_ascii": "Sao Paulo", "country": "Brazil",
             "lat": 1.0, "lng": 1.0},
        ],
    })
    out = {r["name"]: (r["n_matches"], r["min_city_id"])
           for r in cities.city_match_normalized(spark, d).collect()}
    assert out == {"  SÃO   paulo ": (2, 7), "Lima": (0, None)}


def sheet_row(book, sheet, ord_, label, fill=None, **years):
    row = {"workbook": book, "sheet": sheet, "row_ord": ord_, "label": label}
    for y in YEARS:
        row[f"y{y}"] = years.get(f"y{y}", fill)
    return row


def test_double_text_matches_the_jvm_layout(spark):
    values = [571.0, 1584.8, 3.4532235e10, 1e7, 9999999.0, 0.001, 0.0001, -2.5, 123456.789, 1e-5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(F.col("v").cast("string")).collect()]
    assert got == [jvm_double_text(v) for v in values]


def test_drop_from_all_and_schema_summary(spark):
    t1 = spark.createDataFrame([(1, 2, 3, 4)], "colA int, colB int, colC int, colD int")
    t2 = spark.createDataFrame([(1, 2, 3, 4)], "colA int, colB int, colD int, colE int")
    t3 = spark.createDataFrame([(1, "x", 3, "y")], "colA int, colC string, colD int, colE string")
    t4 = spark.createDataFrame([(1,), (1,)], "colA int")
    out = quality.drop_from_all({"t1": t1, "t2": t2, "t3": t3, "t4": t4}, ["colA", "colB", "colC"])
    assert [out[t].columns for t in ["t1", "t2", "t3", "t4"]] == [
        ["colD"], ["colD", "colE"], ["colD", "colE"], []]
    summary = {(r["table_name"], r["column_position"]): (r["column_name"], r["row_count"])
               for r in quality.schema_summary(out).collect()}
    assert summary[("t4", None)] == (None, 2) and summary[("t2", 2)] == ("colE", 1)


def test_annotate_types_labels_every_column(spark):
    df = spark.createDataFrame([(1, "a", 2.0, dt.date(2024, 1, 1))], "n int, s string, x double, d date")
    r = quality.annotate_types(df).first()
    assert (r["n1"], r["s1"], r["x1"], r["d1"]) == (
        "n : IntegerType", "s : StringType", "x : DoubleType", "d : DateType")


def match(mid, year, home, away, h, a, phase="Group stage", cup="Cup", host="H"):
    return {"match_id": mid, "world_cup": cup, "year": year, "host": host, "phase": phase,
            "home": home, "away": away, "h_score": h, "a_score": a}


def player(pid, country, position="FW", dob="01/02/1980", name=None):
    return {"player_id": pid, "player_name": name or f"P{pid}", "dob": dob, "country": country,
            "position": position}


def lineup(mid, pid, team="home", kind="starting"):
    return {"match_id": mid, "player_id": pid, "team": team, "lineups_type": kind}


def event(mid, pid, kind="goal", minute=10):
    return {"match_id": mid, "player_id": pid, "event_type": kind, "minute": minute}


def test_countries_with_gaps_any_path_rule(spark):
    d = write_tables(spark, {
        "countries": [{"country": "A"}, {"country": "B"}, {"country": "C"}, {"country": "C"}],
        "players": [player(1, "B"), player(2, "B"), player(3, "C")],
        "lineups": [lineup(10, 1), lineup(10, 3)],
        "matches": [match(10, 2000, "B", "C", 1, 0)],
    })
    assert sorted(r[0] for r in tournament.countries_with_gaps(spark, d).collect()) == ["A", "B"]


def test_missing_years_of_the_four_year_series(spark):
    d = write_tables(spark, {"matches": [match(i, y, "A", "B", 0, 0)
                                         for i, y in enumerate([2000, 2004, 2006, 2016])]})
    assert [r[0] for r in tournament.missing_tournament_years(spark, d).collect()] == [2012, 2008]
    empty = write_tables(spark, {"matches": []})
    assert tournament.missing_tournament_years(spark, empty).count() == 0


def test_own_goals_count_repeats(spark):
    d = write_tables(spark, {
        "matches": [match(1, 2000, "A", "B", 0, 1), match(2, 2004, "A", "B", 1, 0, host="K")],
        "match_events": [event(1, 5, "owngoal"), event(1, 5, "owngoal"), event(2, 5, "goal"),
                         event(3, 5, "owngoal")],
    })
    out = [(r["year"], r["num_tot_autogoal"]) for r in tournament.own_goals_per_edition(spark, d).collect()]
    assert out == [(2000, 2)]


def test_goals_conceded_merges_identical_matches(spark):
    d = write_tables(spark, {
        "countries": [{"country": "A", "continent": "Europe"}, {"country": "B", "continent": "Asia"}],
        "players": [player(1, "A", position="GK")],
        "lineups": [lineup(1, 1), lineup(2, 1, kind="sub")],
        "matches": [match(1, 2000, "A", "B", 0, 2), match(2, 2004, "A", "B", 0, 2)],
    })
    out = tournament.goals_conceded_by_keeper(spark, d).collect()
    assert [(r["player_id"], r["numero_gol_subiti"]) for r in out] == [(1, 2)]


def test_final_scorers_need_a_home_substitute_and_no_defeat(spark):
    d = write_tables(spark, {
        "players": [player(1, "A", dob="01/02/1980"), player(2, "B"), player(3, "A", dob="unknown")],
        "match_events": [event(1, 1), event(1, 1), event(1, 3), event(2, 2)],
        "lineups": [lineup(1, 1), lineup(1, 9, kind="sub"), lineup(2, 9, team="away", kind="sub")],
        "matches": [match(1, 2006, "A", "B", 2, 1, phase="Final"),
                    match(2, 2010, "B", "A", 1, 0, phase="Final")],
    })
    out = {r["player_id"]: (r["eta_gol"], r["eta_attuale"], r["esito"], r["lineups_type"])
           for r in tournament.final_scorers(spark, d).collect()}
    assert out == {1: (26, 42, "Vittoria", "sub"), 3: (None, None, "Vittoria", "sub")}


def test_scorer_keeper_pairs_by_side(spark):
    d = write_tables(spark, {
        "players": [player(1, "A"), player(7, "A", position="GK"), player(8, "B", position="GK")],
        "lineups": [lineup(1, 1), lineup(1, 7), lineup(1, 8, team="away"),
                    lineup(1, 9, team="away")],
        "match_events": [event(1, 1), event(1, 1, minute=50), event(1, 1, "owngoal"),
                         event(1, 1, "yellow card")],
    })
    out = sorted((r["goal_type"], r["GK_id"]) for r in tournament.scorer_keeper_pairs(spark, d).collect())
    assert out == [("goal", 8), ("owngoal", 7)]


def test_standings_head_to_head_and_hosts(spark):
    d = write_tables(spark, {"matches": [
        match(1, 2000, "A", "B", 2, 1, host="A"), match(2, 2000, "B", "A", 1, 1, host="A"),
        match(3, 2000, "B", "C", None, 1, host="A"),
    ]})
    st = {r["country"]: (r["played"], r["wins"], r["draws"], r["losses"], r["goals_for"])
          for r in tournament.team_standings(spark, d).collect()}
    assert st == {"A": (2, 1, 1, 0, 3), "B": (2, 0, 1, 1, 2)}
    h2h = tournament.head_to_head_records(spark, d).collect()
    assert [(r["team_a"], r["team_b"], r["played"], r["team_a_wins"], r["draws"], r["team_a_goals"])
            for r in h2h] == [("A", "B", 2, 1, 1, 3)]
    host = tournament.host_performance(spark, d).first()
    assert (host["host_played"], host["host_wins"], host["host_draws"]) == (2, 1, 1)


def test_top_scorers_use_dense_rank(spark):
    events = [event(1, p) for p, n in [(1, 3), (2, 3), (3, 2), (4, 1), (5, 0)] for _ in range(n)]
    d = write_tables(spark, {
        "match_events": events + [event(1, 4, "owngoal")],
        "matches": [match(1, 2000, "A", "B", 1, 0)],
        "players": [player(p, "A") for p in range(1, 6)],
    })
    out = sorted((r["player_id"], r["rank"]) for r in tournament.top_scorers_per_edition(spark, d).collect())
    assert out == [(1, 1), (2, 1), (3, 2), (4, 3)]


def test_keeper_clean_sheets_and_ages(spark):
    d = write_tables(spark, {
        "players": [player(1, "A", position="GK", dob="1980-01-01"), player(2, "B", dob="3/4/1975")],
        "lineups": [lineup(1, 1), lineup(1, 1), lineup(2, 1, team="away"), lineup(1, 2, team="away")],
        "matches": [match(1, 2000, "A", "B", 3, 0), match(2, 2004, "B", "A", 1, 0)],
    })
    r = tournament.keeper_clean_sheets(spark, d).first()
    assert (r["starts"], r["clean_sheets"]) == (2, 1)
    ages = {(r["player_id"], r["match_id"]): (r["birth_year"], r["age"])
            for r in tournament.player_age_at_match(spark, d).collect()}
    assert ages == {(1, 1): (None, None), (1, 2): (None, None), (2, 1): (1975, 25)}


def export(survey, n, day, ids, dated=True):
    name = f"{survey}_export_{n}_{day}_000000.xlsx"
    return [{"survey": survey, "file_name": name, "response_id": None if i is None else float(i),
             "data_invio": dt.datetime(2024, 1, 1) if dated else None,
             "answers": [{"question": "q1", "answer": f"a{i}"}]} for i in ids]


def test_dating_by_highest_ids_of_earlier_exports(spark):
    rows = (export("s", 1, "20240101", [1, 3]) + export("s", 2, "20240201", [1, 2, 3, 4, 5])
            + export("s", 3, "20240301", [1, 2, 3, 5, 6, None]))
    d = write_tables(spark, {"survey_exports": rows})
    out = {r["response_id"]: str(r["data_invio"]) for r in surveys.date_survey_responses(spark, d).collect()}
    assert out == {1: "2024-01-01", 2: "2024-01-01", 3: "2024-01-01", None: "2024-01-01",
                   5: "2024-02-01", 6: "2024-03-01"}


def test_dating_with_falling_maxima_later_exports_win(spark):
    rows = (export("s", 1, "20240101", [1, 2]) + export("s", 2, "20240201", [6])
            + export("s", 3, "20240301", [3]) + export("s", 4, "20240401", range(1, 8))
            + export("s", 5, "2024x401", [100]) + export("t", 1, "20240101", [None]))
    d = write_tables(spark, {"survey_exports": rows})
    out = sorted((r["response_id"], str(r["data_invio"]))
                 for r in surveys.date_survey_responses(spark, d).collect())
    assert out == [(1, "2024-01-01"), (2, "2024-01-01"), (3, "2024-02-01"), (4, "2024-04-01"),
                   (5, "2024-04-01"), (6, "2024-04-01"), (7, "2024-04-01")]


def test_first_seen_and_dropped_responses(spark):
    rows = (export("s", 1, "20240101", [1, 2]) + export("s", 2, "20240201", [2, 3])
            + export("s", 3, "20240301", [1, 3, 4]))
    d = write_tables(spark, {"survey_exports": rows})
    first = {r["response_id"]: str(r["first_seen"]) for r in surveys.survey_first_seen_dating(spark, d).collect()}
    assert first == {1: "2024-01-01", 3: "2024-02-01", 4: "2024-03-01"}
    dropped = [(r["response_id"], str(r["last_seen"])) for r in surveys.survey_dropped_responses(spark, d).collect()]
    assert dropped == [(2, "2024-02-01")]


def test_export_validation_flags(spark):
    rows = export("s", 1, "20240101", [1, 1, 2, None]) + export("s", 2, "bad", [None])
    d = write_tables(spark, {"survey_exports": rows})
    out = {r["file_name"].split("_")[2]: (r["rows"], r["null_ids"], r["duplicate_ids"], r["max_id"], r["valid"])
           for r in surveys.survey_export_validation(spark, d).collect()}
    assert out == {"1": (4, 1, 1, 2, True), "2": (1, 1, 0, None, False)}

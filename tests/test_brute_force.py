"""Jobs without reference SQL, checked against plain-Python versions over the given tables."""

import os
import re
import unicodedata

import pandas as pd
import pytest

from tablework.plans import cities, tournament

DATA = ["odd", "sf0.01"]


def _norm(s):
    s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
    return re.sub(r"\s+", " ", s.lower()).strip()


@pytest.mark.parametrize("data", DATA)
def test_normalized_city_matching(spark, data_root, data):
    d = os.path.join(data_root, data)
    mentions = pd.read_parquet(os.path.join(d, "cities.parquet")).dropna().drop_duplicates()
    gaz = pd.read_parquet(os.path.join(d, "world_cities.parquet"))
    index = {}
    for r in gaz.itertuples():
        for name in (r.city_ascii, r.city):
            index.setdefault((_norm(name), _norm(r.country)), set()).add(r.city_id)
    want = {(r.name, r.country): index.get((_norm(r.name), _norm(r.country)), set())
            for r in mentions.itertuples()}
    got = cities.city_match_normalized(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        ids = want[(r["name"], r["country"])]
        assert r["n_matches"] == len(ids)
        assert r["min_city_id"] == (min(ids) if ids else None)


@pytest.mark.parametrize("data", DATA)
def test_goal_minute_quantiles_within_rank_error(spark, data_root, data):
    d = os.path.join(data_root, data)
    ev = pd.read_parquet(os.path.join(d, "match_events.parquet"))
    m = pd.read_parquet(os.path.join(d, "matches.parquet"))
    goals = ev[ev.event_type.isin(["goal", "penalty"]) & ev.minute.notna()].merge(m, on="match_id")
    out = tournament.goal_minute_quantiles(spark, d).collect()
    assert len(out) == goals.phase.nunique()
    for r in out:
        g = goals[goals.phase == r["phase"]].minute
        assert r["n_goals"] == len(g)
        for q, value in [(0.5, r["p50"]), (0.9, r["p90"])]:
            assert (g < value).sum() <= (q + 0.01) * len(g)
            assert (g <= value).sum() >= (q - 0.01) * len(g)


@pytest.mark.parametrize("data", DATA)
def test_city_mention_variants(spark, data_root, data):
    d = os.path.join(data_root, data)
    mentions = pd.read_parquet(os.path.join(d, "cities.parquet")).dropna()
    groups = {}
    for r in mentions.itertuples():
        g = groups.setdefault((_norm(r.name), _norm(r.country)), {"n": 0, "s": set()})
        g["n"] += 1
        g["s"].add((r.name, r.country))
    want = {k: (len(v["s"]), v["n"], sorted(v["s"])) for k, v in groups.items() if len(v["s"]) > 1}
    got = {(r["normalized_name"], r["normalized_country"]):
           (r["variants"], r["mentions"], [tuple(x) for x in r["spellings"]])
           for r in cities.city_mention_variants(spark, d).collect()}
    assert got == want

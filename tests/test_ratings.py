"""Goal strengths against their defining equations, solved on small tables of made-up scores."""

import numpy as np
import pytest

from tablework.plans.ratings import country_goal_strengths, goal_strengths

SCHEMA = "home string, away string, h_score int, a_score int"


def solve(rows):
    """Ratings by many plain rounds."""
    rows = [r for r in rows if None not in r and min(r[2:]) >= 0 and r[0] != r[1]]
    names = sorted({c for r in rows for c in r[:2]})
    at = {c: i for i, c in enumerate(names)}
    met, scored = np.zeros((len(names),) * 2), np.zeros((len(names),) * 2)
    for home, away, h, a in rows:
        i, j = at[home], at[away]
        met[i, j] += 1
        met[j, i] += 1
        scored[i, j] += h
        scored[j, i] += a
    attack = defence = np.ones(len(names))
    for _ in range(20_000):
        attack = (1 + scored.sum(1)) / (1 + met @ defence)
        defence = (1 + scored.sum(0)) / (1 + met @ attack)
    return {c: (met[i].sum(), scored[i].sum(), scored[:, i].sum(), attack[i], defence[i]) for c, i in at.items()}


def check(result, rows):
    got = {r["country"]: tuple(r)[1:] for r in result.collect()}
    want = solve(rows)
    assert got.keys() == want.keys()
    for country, values in want.items():
        assert got[country] == pytest.approx(values, rel=1e-5)


def test_strengths_solve_their_equations_in_leagues_that_never_meet(spark):
    rng = np.random.default_rng(5)
    league = [(f"a{i}", f"a{j}", int(rng.poisson(2)), int(rng.poisson(1))) for i in range(5) for j in range(5) if i != j]
    pair = [("b", "c", 3, 0)] * 30 + [("c", "b", 1, 5)] * 10
    odd = [("a1", "a1", 9, 9), ("a1", "a2", None, 1), ("a1", "a2", -1, 1), (None, "a2", 4, 4)]
    rows = league + pair + odd
    check(goal_strengths(spark.createDataFrame(rows, SCHEMA)), rows)


def test_strengths_of_all_matches(spark, sf001):
    matches = spark.read.parquet(f"{sf001}/matches.parquet").select("home", "away", "h_score", "a_score")
    check(country_goal_strengths(spark, sf001), [tuple(r) for r in matches.collect()])


def test_no_matches_give_no_strengths(spark):
    assert goal_strengths(spark.createDataFrame([], SCHEMA)).count() == 0

"""Reusable operators against brute-force versions on generated inputs."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablework.operators.counters import reset_aware_cumulative
from tablework.operators.intervals import last_matching_interval
from tablework.operators.ranking import top_k_with_ties
from tablework.operators.running import bucketed_running_sum

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 6)), min_size=1, max_size=40),
       st.integers(1, 4), st.booleans(), st.integers(1, 5))
def test_top_k_with_ties_matches_brute_force(spark, rows, k, dense, parts):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g string, id int, v int")
    df = df.repartition(parts)
    got = sorted((r["g"], r["id"], r["rank"]) for r in
                 top_k_with_ties(df, ["g"], "v", k, dense=dense).collect())
    want = []
    for i, (g, v) in enumerate(rows):
        others = [w for h, w in rows if h == g and w > v]
        rank = 1 + (len(set(others)) if dense else len(others))
        if rank <= k:
            want.append((g, i, rank))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from("xy"), st.integers(-5, 9)),
                min_size=1, max_size=30, unique_by=lambda t: (t[0], t[1])))
def test_bucketed_running_sum_matches_a_global_running_sum(spark, rows):
    df = spark.createDataFrame(rows, "day int, cat string, v int")
    out = bucketed_running_sum(df, ["day", "cat"], "v", "run", F.floor(F.col("day") / 7))
    got = {(r["day"], r["cat"]): r["run"] for r in out.collect()}
    total, want = 0, {}
    for day, cat, v in sorted(rows):
        total += v
        want[(day, cat)] = total
    assert got == want


@SETTINGS
@given(st.lists(st.integers(0, 12), min_size=1, max_size=6),
       st.lists(st.one_of(st.none(), st.integers(-1, 14)), max_size=20))
def test_last_matching_interval_matches_brute_force(spark, maxima, ids):
    intervals = [("s", k, prev + 1, m, f"d{k}") for k, (prev, m) in
                 enumerate(zip(maxima, maxima[1:]), start=2)]
    iv = spark.createDataFrame(intervals, "key string, k int, lo int, hi int, v string")
    rows = spark.createDataFrame([("s", i, n) for n, i in enumerate(ids)], "key string, id int, n int")
    got = {r["n"]: r["out"] for r in last_matching_interval(rows, iv, "key", "id", "out").collect()}
    for n, i in enumerate(ids):
        hits = [v for _, k, lo, hi, v in intervals if i is not None and lo <= i <= hi]
        assert got[n] == (hits[-1] if hits else None)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(-8, 30), st.integers(-2, 25)), max_size=25))
def test_later_intervals_win_however_they_overlap(spark, found):
    intervals = [(key, k, lo, lo + length, f"v{k}") for k, (key, lo, length) in enumerate(found)]
    iv = spark.createDataFrame(intervals, "key string, k int, lo int, hi int, v string")
    rows = spark.createDataFrame([(key, i) for key in "abc" for i in range(-10, 60)], "key string, id int")
    got = {(r["key"], r["id"]): r["out"] for r in last_matching_interval(rows, iv, "key", "id", "out").collect()}
    for key, i in got:
        hits = [v for own, _, lo, hi, v in intervals if own == key and lo <= i <= hi]
        assert got[key, i] == (hits[-1] if hits else None)


def test_interval_lookup_with_thousands_of_overlapping_intervals(spark):
    rng = np.random.default_rng(3)
    lo = rng.integers(0, 1_000_000, 5000)
    hi = lo + rng.integers(0, 300_000, 5000)
    iv = spark.createDataFrame(pd.DataFrame({"key": "s", "k": range(5000), "lo": lo, "hi": hi, "v": range(5000)}))
    ids = np.concatenate([rng.integers(-10, 1_400_000, 3000), lo[:500], hi[:500], hi[:500] + 1])
    rows = spark.createDataFrame(pd.DataFrame({"key": "s", "id": ids}))
    got = last_matching_interval(rows, iv, "key", "id", "out").toPandas()
    for i, out in zip(got["id"], got["out"]):
        hits = np.flatnonzero((lo <= i) & (i <= hi))
        assert out == hits[-1] if len(hits) else pd.isna(out)


@SETTINGS
@given(st.lists(st.integers(0, 400), min_size=1, max_size=25))
def test_cumulative_never_decreases_for_non_negative_counters(spark, values):
    df = spark.createDataFrame([("a", d, v) for d, v in enumerate(values)], "k string, d int, v int")
    out = reset_aware_cumulative(df, ["k"], "d", "v").orderBy("d").toPandas()
    assert (out["diff_km_prev_day"] >= 0).all()
    assert out["km_tot_cumulati"].is_monotonic_increasing


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tablework.plans import mileage

    base = mileage.cumulative_exact(mileage._readings(spark, sf001))
    shuffled = mileage.cumulative_exact(mileage._readings(spark, sf001).repartition(3, "classe_ambientale"))
    keys = ["targa_hmac", "di_datafile", "categoria_veicolo", "alimentazione_veicolo", "classe_ambientale"]
    a = base.toPandas().sort_values(keys).reset_index(drop=True)
    b = shuffled.toPandas().sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)

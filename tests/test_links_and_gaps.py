"""Wide transposed sheets, distance spread over gaps, and how survey questions go together."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tablework.plans import mileage, surveys
from tests.tables import reading, write_tables


def test_distance_over_a_gap_is_shared(spark):
    d = write_tables(spark, {"vehicle_km_readings": [
        reading(day="2024-01-01", a1_e="10"), reading(day="2024-01-04", a1_e="40"), reading(day="2024-01-05", a1_e="39")]})
    got = [tuple(r)[4:] for r in mileage.daily_km_gaps_spread(spark, d).orderBy("day").collect()]
    assert [(day.day, *rest) for day, *rest in got] == [
        (1, 10.0, 1, True), (2, 10.0, 3, False), (3, 10.0, 3, False), (4, 10.0, 3, True), (5, 0.0, 1, True)]


def plain_links(rows):
    firsts = []
    for answers in rows:
        seen = {}
        for q, a in answers:
            if q is not None:
                seen.setdefault(q, a)
        firsts.append({q: a for q, a in seen.items() if a is not None})
    links = {}
    for x, y in combinations(sorted({q for row in firsts for q in row}), 2):
        both = [(row[x], row[y]) for row in firsts if x in row and y in row]
        if both:
            n, o = len(both), Counter(both)
            ra, rb = Counter(a for a, _ in both), Counter(b for _, b in both)
            chi2 = sum((o[a, b] - ra[a] * rb[b] / n) ** 2 / (ra[a] * rb[b] / n) for a in ra for b in rb)
            k = min(len(ra), len(rb))
            links[x, y] = (n, len(ra), len(rb), math.sqrt(chi2 / (n * (k - 1))) if k > 1 else None)
    return links


def test_question_links(spark):
    rng = random.Random(8)
    rows = [[("q1", rng.choice("ab")), ("q2", rng.choice(["x", "y", "z", None])), ("q1", "again"), (None, "?"), ("é", "same")] for _ in range(60)]
    rows = [r + [("q3", r[0][1].upper())] for r in rows] + [[], [("q4", None)], [("q5", "x"), ("q1", "a")]]
    table = spark.createDataFrame([("s", r) for r in rows] + [("none", None)], "survey string, answers array<struct<question string, answer string>>")
    got = {(r["question_a"], r["question_b"]): tuple(r)[3:] for r in surveys.question_links(table).collect()}
    want = plain_links(rows)
    assert got.keys() == want.keys() and got["q1", "q3"][3] == pytest.approx(1)
    for pair, values in want.items():
        assert got[pair][:3] == values[:3] and got[pair][3] == (values[3] and pytest.approx(values[3])), pair

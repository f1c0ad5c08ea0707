"""Merging gazetteer listings against a plain version."""

import math
import random

import pytest

from tablework.plans import gazetteer
from tablework.session import shared_root
from tests.tables import write_tables


def km(a, b):
    (la, ga), (lb, gb) = [(math.radians(r["lat"]), math.radians(r["lng"])) for r in (a, b)]
    return 6371 * math.acos(min(1, math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(ga - gb)))


def plain(rows):
    masters = {r["city_id"]: r["city_id"] for r in rows}
    alike = lambda r: (r["_name"], r["country"].strip().lower())
    for _ in rows:
        for a in rows:
            for b in rows:
                if alike(a) == alike(b) and km(a, b) <= 100:
                    masters[a["city_id"]] = min(masters[a["city_id"]], masters[b["city_id"]])
    return masters


def test_listings_of_a_city_are_merged(spark):
    rng = random.Random(3)
    rows = []
    for i in rng.sample(range(100), 60):
        name = rng.choice(["salo", "riva"])
        written = rng.choice([name, name.upper(), f" {name} ", name.replace("o", "ò")])
        rows.append({"city_id": i, "city": name, "city_ascii": written, "_name": name, "country": rng.choice(["Italy", "italy "]),
                     "lat": 45 + rng.random() * 8, "lng": rng.choice([-1, 1]) * 179 + rng.random() * 0.9})
    chain = [{"city_id": 200 - i, "city": "x", "city_ascii": "x", "_name": "x", "country": "Y", "lat": 10 + 0.8 * i, "lng": 5.0} for i in range(12)]
    rows += chain
    d = write_tables(spark, {"world_cities": rows + rows[:9]})
    got = {r["city_id"]: r for r in gazetteer.gazetteer_merge(spark, d).collect()}
    masters, by_id = plain(rows), {r["city_id"]: r for r in rows}
    assert {i: r["master_id"] for i, r in got.items()} == masters and masters[200] == 189
    for i, r in got.items():
        assert r["listings"] == sum(m == masters[i] for m in masters.values())
        assert r["km_to_master"] == (0 if i == masters[i] else pytest.approx(km(by_id[i], by_id[masters[i]]), rel=1e-6))
    clean = spark.read.parquet(f"{shared_root(spark)}/tablework/gazetteer_merge/*/gazetteer")
    assert sorted(r["city_id"] for r in clean.collect()) == sorted(set(masters.values()))

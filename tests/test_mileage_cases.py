"""Worked cases for the mileage jobs, on tables the tests build (with odd rows)."""

import pytest
from pyspark.sql import functions as F

from tablework.plans import mileage
from tablework.sources.tables import MEASURES
from tests.tables import reading, write_tables


def km_series(values):
    """One plate on consecutive days whose whole counter sits in one measure."""
    return [reading(day=f"2024-01-{i + 1:02d}", a1_e=str(v).replace(".", ","))
            for i, v in enumerate(values)]


def test_parsing_sums_repeats_and_ignores_unreadable_text(spark):
    rows = [reading(a1_e=v) for v in ["1,5", " 2,25", None, "1.234,5", "n.d.", ""]]
    rows += [reading(plate="p2", a1_e=None)]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = {r["targa_hmac"]: r for r in mileage.daily_vehicle_km(spark, d).collect()}
    assert out["p1"]["Km_a1_e"] == 3.75
    assert out["p2"]["Km_a1_e"] == 0.0
    assert out["p1"]["Km_a2_e"] == 0.0


def test_sums_round_half_away_from_zero_exactly(spark):
    rows = [reading(a1_e="0,125"), reading(a1_e="0,0"), reading(plate="n", a1_e="-0,125")]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = {r["targa_hmac"]: r["Km_a1_e"] for r in mileage.daily_vehicle_km(spark, d).collect()}
    assert out == {"p1": 0.13, "n": -0.13}


def test_subtotals_of_all_ones(spark):
    d = write_tables(spark, {"vehicle_km_readings": [reading(**{m: "1" for m in MEASURES})]})
    r = mileage.km_subtotals(spark, d).first()
    for name in ["Km_tot_eco", "Km_tot_noeco", "Km_tot_u", "Km_tot_a"]:
        assert r[name] == 4
    assert r["Km_tot_a1"] == r["Km_tot_a2"] == 5
    for name in ["Km_tot_e", "Km_tot_a1_u", "Km_tot_a1_a", "Km_tot_a2_u", "Km_tot_a2_a"]:
        assert r[name] == 2
    assert r["Km_tot"] == 10


def _series(spark, values):
    d = write_tables(spark, {"vehicle_km_readings": km_series(values)})
    return mileage.reset_aware_cumulative_km(spark, d).orderBy("di_datafile").collect()


def test_dips_resets_and_recovery(spark):
    rows = _series(spark, [150, 200, 190, 90, 300, 20, 20, 35])
    assert [r["diff_km_prev_day"] for r in rows] == [150, 50, 0, 0, 210, 20, 0, 15]
    assert [r["km_tot_cumulati"] for r in rows] == [150, 200, 200, 200, 410, 430, 430, 445]
    assert [r["diff_km_negativi"] for r in rows][:4] == [150, 50, -10, -100]


def test_a_drop_of_exactly_100_is_not_a_reset(spark):
    rows = _series(spark, [128.02, 28.02])
    assert [r["diff_km_prev_day"] for r in rows] == [128.02, 0]
    d = write_tables(spark, {"vehicle_km_readings": km_series([128.02, 28.02, 300, 150])})
    resets = mileage.counter_reset_events(spark, d).collect()
    assert [(r["previous_km_tot"], r["Km_tot"]) for r in resets] == [(300.0, 150.0)]


def test_class_change_starts_a_new_series(spark):
    rows = [reading(day="2024-01-01", a1_e="100"), reading(day="2024-01-02", a1_e="150"),
            reading(day="2024-01-03", cls="EURO 5", a1_e="160")]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = mileage.reset_aware_cumulative_km(spark, d).orderBy("di_datafile").collect()
    assert [r["diff_km_prev_day"] for r in out] == [100, 50, 160]
    changes = mileage.vehicle_class_changes(spark, d).collect()
    assert [(str(r["change_date"]), r["previous_classes"], r["classes"]) for r in changes] == [
        ("2024-01-03", ["EURO 6"], ["EURO 5"])
    ]


def test_zone_activity_never_tests_a1_u_noeco(spark):
    rows = [reading(a1_u_noeco="5"), reading(day="2024-01-02", a1_u_eco="1", a2_e="2"),
            reading(day="2024-01-03", activated=None, a1_e="9")]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = {str(r["di_datafile"]): (r["veicoli_attivi_a2"], r["veicoli_attivi_a1"],
                                   r["veicoli_attivi_totali"])
           for r in mileage.zone_activity(spark, d).collect()}
    assert out == {"2024-01-01": (0, 0, 0), "2024-01-02": (1, 1, 2)}


def test_category_totals_leave_out_km_u2_and_repeat_the_grand_total(spark):
    def four(day, cat, a, b, c, e):
        return reading(day=day, cat=cat, a1_a_eco=str(a), a2_a_eco=str(b), a1_u_eco=str(c),
                       a2_u_eco=str(e))
    rows = [four("2024-01-01", "M1", 1, 2, 3, 4), four("2024-01-02", "M1", 10, 20, 30, 40)]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    grand = mileage.daily_category_totals(spark, d).orderBy("di_datafile").collect()
    assert [r["km_tot"] for r in grand] == [6, 60]
    assert [r["km_cumulati"] for r in grand] == [66, 66]
    running = mileage.daily_category_running_totals(spark, d).orderBy("di_datafile").collect()
    assert [r["km_cumulati"] for r in running] == [6, 66]


def test_running_total_crosses_month_buckets_in_order(spark):
    days = ["2024-01-31", "2024-02-01", "2024-03-15", "2024-01-01"]
    rows = [reading(day=day, cat=c, a1_a_eco="1") for day in days for c in ["B", "A"]]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = mileage.daily_category_running_totals(spark, d).orderBy(
        "di_datafile", "categoria_veicolo").collect()
    assert [r["km_cumulati"] for r in out] == [1, 2, 3, 4, 5, 6, 7, 8]


def test_gaps_and_missing_days(spark):
    rows = [reading(day=day, a1_e="1") for day in ["2024-01-01", "2024-01-02", "2024-01-06"]]
    rows.append(reading(plate="p2", day="2024-01-04", a1_e="1"))
    d = write_tables(spark, {"vehicle_km_readings": rows})
    gaps = mileage.reading_gaps_per_vehicle(spark, d).collect()
    assert [(str(g["gap_start"]), str(g["gap_end"]), g["missing_days"]) for g in gaps] == [
        ("2024-01-03", "2024-01-05", 3)
    ]
    missing = sorted(str(r["missing_day"]) for r in mileage.missing_days_fleetwide(spark, d).collect())
    assert missing == ["2024-01-03", "2024-01-05"]


def test_top_vehicles_keep_ties_at_the_boundary(spark):
    rows = []
    for i, km in enumerate([50, 40, 40, 10]):
        rows.append(reading(plate=f"v{i}", a1_e=str(km)))
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = mileage.top_vehicles_by_km(spark, d, k=2).collect()
    assert sorted((r["targa_hmac"], r["rank"]) for r in out) == [("v0", 1), ("v1", 2), ("v2", 2)]


def test_validation_quarantines_unreadable_measures_only(spark):
    rows = [reading(a1_e="n.d.", a2_e="1.234,5", a1_u_eco=None), reading(a1_e="3,5"),
            reading(a1_e="n.d.")]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = mileage.mileage_reading_validation(spark, d).collect()
    assert sorted(tuple(r["bad_measures"]) for r in out) == [("a1_e",), ("a1_e", "a2_e")]


def test_dedup_counts_copies_and_keeps_leading_space_apart(spark):
    rows = [reading(a1_e="1"), reading(a1_e="1"), reading(a1_e=" 1"), reading(a1_e=None),
            reading(a1_e=None)]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    out = mileage.mileage_dedup_readings(spark, d).collect()
    assert sorted((r["a1_e"] or "", r["copies"]) for r in out) == [("", 2), (" 1", 1), ("1", 2)]


def test_late_file_report(spark):
    rows = [reading(loaded="2024-01-02 10:00:00"), reading(loaded="2024-01-08 00:00:01"),
            reading(loaded="2024-02-01 23:59:59")]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    r = mileage.late_file_report(spark, d).first()
    assert (r["rows"], r["late_rows"], r["max_delay_days"]) == (3, 2, 31)


def test_sample_is_a_sub_bag_and_repeatable(spark, sf001):
    a = mileage.stratified_reading_sample(spark, sf001)
    b = mileage.stratified_reading_sample(spark, sf001)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    whole = mileage._readings(spark, sf001)
    assert a.exceptAll(whole).count() == 0
    counts = {r[0]: r[1] for r in whole.groupBy("categoria_veicolo").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("categoria_veicolo").count().collect()}
    for cat, n in counts.items():
        assert abs(kept.get(cat, 0) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1


def test_approximate_distinct_plates_within_5_percent(spark, sf001):
    exact = {r[0]: r[1] for r in mileage.active_vehicles_per_day(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in mileage.approx_active_vehicles_per_day(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_increment_quantiles_within_rank_error(spark, data_root, data):
    import os

    d = os.path.join(data_root, data)
    rows = mileage.cumulative_exact(mileage._readings(spark, d)).where(
        F.col("diff_km_prev_day") > 0
    ).select("categoria_veicolo", "alimentazione_veicolo",
             F.col("diff_km_prev_day").cast("double").alias("v")).toPandas()
    out = mileage.approx_km_quantiles_by_class(spark, d).collect()
    assert len(out) == rows.groupby(["categoria_veicolo", "alimentazione_veicolo"]).ngroups
    for r in out:
        g = rows[(rows.categoria_veicolo == r["categoria_veicolo"])
                 & (rows.alimentazione_veicolo == r["alimentazione_veicolo"])]["v"]
        assert r["n"] == len(g)
        for q, value in [(0.5, r["p50"]), (0.95, r["p95"])]:
            assert (g < value).sum() <= (q + 0.01) * len(g)
            assert (g <= value).sum() >= (q - 0.01) * len(g)


def test_history_table_is_replaced_by_a_second_run(spark, odd):
    first = sorted(map(repr, mileage.mileage_history_table(spark, odd).collect()))
    second_df = mileage.mileage_history_table(spark, odd)
    second = sorted(map(repr, second_df.collect()))
    assert first == second
    assert len(second) == mileage.reset_aware_cumulative_km(spark, odd).count()
    assert spark.catalog.tableExists("mileage_history")

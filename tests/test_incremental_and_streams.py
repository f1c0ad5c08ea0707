"""Incremental tables and streams: replays change nothing, restarts lose nothing."""

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from tablework.plans import surveys, surveys_merge
from tablework.sources.tables import read_table
from tablework.streaming import match_tallies, survey_dating
from tests.tables import reading, write_tables


def fresh(prefix="run-"):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def bag(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def test_survey_merge_keeps_latest_values_and_quarantines_bad_ids(spark):
    def row(n, day, rid, answer, when=None):
        return {"survey": "s", "file_name": f"s_export_{n}_{day}_000000.xlsx",
                "response_id": rid, "data_invio": when, "answers": [{"question": "q", "answer": answer}]}

    rows = [row(1, "20240101", 1.0, "old", dt.datetime(2024, 1, 1)), row(1, "20240101", 2.0, "x"),
            row(2, "20240201", 1.0, "new"), row(2, "20240201", 3.0, "y"), row(2, "20240201", 3.0, "z"),
            row(2, "20240201", None, "n")]
    d = write_tables(spark, {"survey_exports": rows})
    exports = read_table(spark, d, "survey_exports")
    root = fresh()
    dated = surveys.with_export_date(exports)
    late = dated.where(F.col("export_date") > F.lit("2024-01-15").cast("date")).select(*exports.columns)
    early = dated.where(F.col("export_date") <= F.lit("2024-01-15").cast("date")).select(*exports.columns)
    assert surveys_merge.apply_exports(late, root) == 1
    assert surveys_merge.apply_exports(early, root) == 1
    assert surveys_merge.apply_exports(exports, root) == 0
    out = {r["response_id"]: (r["answers"], r["data_invio"], str(r["first_export"]), str(r["last_export"]))
           for r in surveys_merge.read_responses(spark, root).collect()}
    assert out == {1: (["new"], None, "2024-01-01", "2024-02-01"),
                   2: (["x"], None, "2024-01-01", "2024-01-01")}
    quarantine = spark.read.parquet(f"{root}/quarantine")
    assert sorted(r["reason"] for r in quarantine.collect()) == ["null_id", "repeated_id", "repeated_id"]


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def _run(start, *args, **kwargs):
    q = start(*args, **kwargs)
    q.awaitTermination()
    assert q.exception() is None


def test_match_tallies_resume_after_a_stop(spark):
    events = [{"match_id": m, "player_id": 1, "event_type": t, "minute": None}
              for m, t in [(1, "goal"), (1, "goal"), (1, "penalty"), (1, "owngoal"), (2, "red card"),
                           (2, "yellow card"), (3, "goal")]]
    d = write_tables(spark, {"match_events": events})
    ev = read_table(spark, d, "match_events")
    root = fresh()
    _land(ev.where("match_id = 1"), f"{root}/landing", "a")
    _run(match_tallies.start, spark, f"{root}/landing/*/*.parquet", f"{root}/table", f"{root}/cp")
    _land(ev.where("match_id > 1"), f"{root}/landing", "b")
    _land(ev.where("match_id = 1 and event_type = 'goal'"), f"{root}/landing", "c")
    _run(match_tallies.start, spark, f"{root}/landing/*/*.parquet", f"{root}/table", f"{root}/cp")
    out = {r["match_id"]: tuple(r)[1:] for r in match_tallies.read_tallies(spark, f"{root}/table").collect()}
    assert out == {1: (5, 1, 0, 6), 2: (0, 0, 2, 2), 3: (1, 0, 0, 1)}


def test_survey_stream_handles_exports_out_of_order(spark, odd):
    rows = read_table(spark, odd, "survey_exports")
    dated = surveys.with_export_date(rows)
    root = fresh()
    last_first = dated.where(F.year("export_date") >= 2023).select(*rows.columns)
    rest = dated.where((F.year("export_date") < 2023) | F.col("export_date").isNull()).select(*rows.columns)
    last_first.repartition("survey", "file_name").write.parquet(f"{root}/landing/a")
    _run(survey_dating.start, spark, f"{root}/landing/*/*.parquet", f"{root}/state", f"{root}/cp")
    rest.repartition("survey", "file_name").write.parquet(f"{root}/landing/b")
    _run(survey_dating.start, spark, f"{root}/landing/*/*.parquet", f"{root}/state", f"{root}/cp")
    got = survey_dating.read_dated(spark, f"{root}/state")
    assert bag(got) == bag(surveys.date_survey_responses(spark, odd))


def _three_loads(spark):
    rows = [reading(day="2024-01-01", a1_e="100", loaded="2024-01-01 12:00:00"),
            reading(day="2024-01-02", a1_e="150", loaded="2024-01-02 12:00:00"),
            reading(day="2024-01-03", a1_e="170", loaded="2024-01-03 12:00:00"),
            reading(day="2024-01-02", a1_e="30", loaded="2024-01-05 12:00:00")]
    d = write_tables(spark, {"vehicle_km_readings": rows})
    readings = read_table(spark, d, "vehicle_km_readings")
    day = F.to_date("loaded_at")
    return d, readings, [readings.where(day == F.lit(x).cast("date"))
                         for x in ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05"]]

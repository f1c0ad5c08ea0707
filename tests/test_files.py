"""CSV folders read as separate tables, and CSV reports."""

import os
import tempfile

from tablework.plans import tournament
from tablework.sources.files import csv_tables, write_csv
from tablework.sources.tables import SCHEMAS, read_table

TOURNAMENT = ["countries", "players", "lineups", "matches", "match_events"]


def test_tournament_tables_from_a_csv_folder(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TOURNAMENT:
        pdf = read_table(spark, odd, name).toPandas()
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8-sig") as f:
            pdf.to_csv(f, sep=";", index=False)
    tables = csv_tables(spark, folder, sep=";", schemas={n: SCHEMAS[n] for n in TOURNAMENT})
    assert sorted(tables) == sorted(TOURNAMENT)
    assert tables["countries"].columns == ["country", "continent"]
    from_csv = tournament.countries_with_gaps_of(
        tables["countries"], tables["players"], tables["lineups"], tables["matches"])
    from_parquet = tournament.countries_with_gaps(spark, odd)
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
    inferred = csv_tables(spark, folder, sep=";")
    assert inferred["matches"].schema["match_id"].dataType.typeName() in ("integer", "long")


def test_csv_report_modes(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    df = spark.createDataFrame([(1, "a;b"), (2, None)], "n int, s string")
    write_csv(df, folder, single_file=True, sep=";")
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    back = spark.read.option("header", True).option("sep", ";").schema("n int, s string").csv(folder)
    assert sorted(back.collect()) == sorted(df.collect())
    try:
        write_csv(df, folder)
        raise AssertionError("an existing report must not be overwritten silently")
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)

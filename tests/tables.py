"""Build small input tables for tests: rows by column name, written as Parquet files."""

from __future__ import annotations

import os
import tempfile

from tablework.sources.tables import MEASURES, SCHEMAS


def write_tables(spark, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (dicts; missing columns are null) under a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def reading(plate="p1", day="2024-01-01", activated="2023-01-01", cat="M1", fuel="BENZINA",
            cls="EURO 6", loaded=None, **measures) -> dict:
    """One vehicle reading; measures are given as text by name (others null)."""
    import datetime as dt

    d = dt.date.fromisoformat(day)
    row = {
        "targa_hmac": plate, "di_datafile": d,
        "data_attivazione": dt.date.fromisoformat(activated) if activated else None,
        "categoria_veicolo": cat, "alimentazione_veicolo": fuel, "classe_ambientale": cls,
        "loaded_at": dt.datetime.fromisoformat(loaded) if loaded else dt.datetime.combine(
            d + dt.timedelta(days=1), dt.time(8)),
    }
    for m in MEASURES:
        row[m] = measures.get(m)
    return row

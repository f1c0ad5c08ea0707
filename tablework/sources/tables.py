"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASURES = [
    "a1_u_eco", "a1_a_noeco", "a1_u_noeco", "a1_a_eco", "a1_e",
    "a2_e", "a2_u_eco", "a2_u_noeco", "a2_a_noeco", "a2_a_eco",
]
"""The ten distance measures of a reading, in table column order."""

BANDS = ["nonstorico", "20", "30", "40", "50", "60", "70", "oltre_70"]
"""Suffixes of the eight registration-age band columns, in table column order."""

YEARS = list(range(1995, 2016))
"""Years of the wide cost-sheet columns ``y1995`` .. ``y2015``."""


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _i(name: str) -> T.StructField:
    return T.StructField(name, T.IntegerType())


def _l(name: str) -> T.StructField:
    return T.StructField(name, T.LongType())


def _d(name: str) -> T.StructField:
    return T.StructField(name, T.DoubleType())


def _date(name: str) -> T.StructField:
    return T.StructField(name, T.DateType())


SCHEMAS: dict[str, T.StructType] = {
    "owner_counts": T.StructType(
        [_s("provincia"), _s("tipo_veicolo"), _i("femmine"), _i("maschi"), _date("data_riferimento")]
    ),
    "registration_counts": T.StructType(
        [_s("tipo_veicolo"), _s("provincia")]
        + [_i(f"fascia_anno_immatric_{b}") for b in BANDS]
        + [_i("totale"), _date("data_riferimento")]
    ),
    "world_cities": T.StructType(
        [_l("city_id"), _s("city"), _s("city_ascii"), _s("country"), _d("lat"), _d("lng"),
         _s("capital"), _l("population")]
    ),
    "cities": T.StructType([_s("name"), _s("country")]),
    "cost_sheets": T.StructType(
        [_s("workbook"), _i("sheet"), _i("row_ord"), _s("label")] + [_d(f"y{y}") for y in YEARS]
    ),
    "countries": T.StructType([_s("country"), _s("continent")]),
    "players": T.StructType(
        [_l("player_id"), _s("player_name"), _s("dob"), _s("country"), _s("position")]
    ),
    "matches": T.StructType(
        [_l("match_id"), _s("world_cup"), _i("year"), _s("host"), _s("phase"), _s("home"),
         _s("away"), _i("h_score"), _i("a_score")]
    ),
    "lineups": T.StructType([_l("match_id"), _l("player_id"), _s("team"), _s("lineups_type")]),
    "match_events": T.StructType(
        [_l("match_id"), _l("player_id"), _s("event_type"), _i("minute")]
    ),
    "vehicle_km_readings": T.StructType(
        [_s("targa_hmac"), _date("di_datafile"), _date("data_attivazione"),
         _s("categoria_veicolo"), _s("alimentazione_veicolo"), _s("classe_ambientale")]
        + [_s(m) for m in MEASURES]
        + [T.StructField("loaded_at", T.TimestampNTZType())]
    ),
    "survey_exports": T.StructType(
        [_s("survey"), _s("file_name"), _d("response_id"),
         T.StructField("data_invio", T.TimestampNTZType()),
         T.StructField(
             "answers",
             T.ArrayType(T.StructType([_s("question"), _s("answer")])),
         )]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Expose input tables as temporary views, so jobs can read them by name."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)

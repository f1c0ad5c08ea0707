"""Reference SQL (DuckDB dialect) stating what each table-wide job returns."""

from pyspark.sql import types as T

from tablework.sources.tables import SCHEMAS

_INPUTS = [
    "owner_counts", "registration_counts", "world_cities", "cities", "cost_sheets",
    "countries", "players", "matches", "lineups", "match_events", "vehicle_km_readings",
    "survey_exports",
]
_TOURNAMENT = ["countries", "players", "matches", "lineups", "match_events"]
_DROPPED = ["country", "player_id", "match_id"]


def _summary_part(table: str) -> str:
    kept = [f.name for f in SCHEMAS[table].fields if f.name not in _DROPPED]
    if not kept:
        return (f"SELECT '{table}' AS table_name, CAST(NULL AS INTEGER) AS column_position, "
                f"CAST(NULL AS VARCHAR) AS column_name, (SELECT COUNT(*) FROM {table}) AS row_count")
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {i} AS column_position, '{c}' AS column_name, "
        f"(SELECT COUNT(*) FROM {table}) AS row_count"
        for i, c in enumerate(kept, start=1)
    )


DROP_COLUMNS_EVERYWHERE_SQL = " UNION ALL ".join(_summary_part(t) for t in _TOURNAMENT)


def _type_name(dtype) -> str:
    return type(dtype).__name__


ANNOTATE_COLUMN_TYPES_SQL = "SELECT *, " + ", ".join(
    f"'{f.name} : {_type_name(f.dataType)}' AS {f.name}1" for f in SCHEMAS["matches"].fields
) + " FROM matches"


def _profile(table: str) -> str:
    parts = []
    for i, f in enumerate(SCHEMAS[table].fields, start=1):
        blank = (
            f"COUNT(*) FILTER (WHERE \"{f.name}\" IS NOT NULL AND regexp_full_match(\"{f.name}\", '\\s*'))"
            if isinstance(f.dataType, T.StringType) else "CAST(NULL AS BIGINT)"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i} AS column_position, "
            f"COUNT(*) AS rows, COUNT(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, "
            f"{blank} AS blank_strings FROM {table}"
        )
    return " UNION ALL ".join(parts)


TABLE_NULL_PROFILE_SQL = " UNION ALL ".join(_profile(t) for t in _INPUTS)

EXACT_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in _INPUTS
)

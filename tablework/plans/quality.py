"""Table-wide jobs: schema housekeeping and data-quality reports over every input table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.sources.tables import read_table

INPUT_TABLES = [
    "owner_counts", "registration_counts", "world_cities", "cities", "cost_sheets",
    "countries", "players", "matches", "lineups", "match_events", "vehicle_km_readings",
    "survey_exports",
]
TOURNAMENT_TABLES = ["countries", "players", "matches", "lineups", "match_events"]


def drop_from_all(tables: Mapping[str, DataFrame], columns: Sequence[str]) -> dict[str, DataFrame]:
    """Drop the named columns from every table, ignoring names a table lacks."""
    return {name: df.drop(*[c for c in columns if c in df.columns]) for name, df in tables.items()}


def schema_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column (1-based position) with the table's row count.

    A table without columns still gives one row, with null position and name.
    """
    parts = []
    for name, df in tables.items():
        cols = F.array(
            *[F.struct(F.lit(i).alias("column_position"), F.lit(c).alias("column_name"))
              for i, c in enumerate(df.columns, start=1)]
        ) if df.columns else F.array(
            F.struct(F.lit(None).cast("int").alias("column_position"),
                     F.lit(None).cast("string").alias("column_name"))
        )
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.inline(cols), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_columns_everywhere(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("country", "player_id", "match_id"),
) -> DataFrame:
    """Remove the same columns from the tournament tables and describe what remains."""
    tables = {t: read_table(spark, data_dir, t) for t in TOURNAMENT_TABLES}
    return schema_summary(drop_from_all(tables, columns))


def type_label(dtype: T.DataType) -> str:
    """Spark's name for a type: ``IntegerType``, ``StringType``, ``DateType`` ..."""
    return type(dtype).__name__


def annotate_types(df: DataFrame, suffix: str = "1") -> DataFrame:
    """Append, per column ``c``, a constant column ``c`` + suffix holding ``'c : TypeName'``."""
    return df.withColumns(
        {f.name + suffix: F.lit(f"{f.name} : {type_label(f.dataType)}") for f in df.schema.fields}
    )


def annotate_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matches table with a name-and-type column for each of its columns."""
    return annotate_types(read_table(spark, data_dir, "matches"))


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and blank strings of every column, from one aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & c.rlike(r"^\s*$")).alias(f"b{i}"))
    counted = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("column_position"),
                F.col(f"n{i}").alias("nulls"),
                (F.col(f"b{i}") if isinstance(f.dataType, T.StringType)
                 else F.lit(None).cast("bigint")).alias("blank_strings"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return counted.select(
        F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(cells)
    ).select("table_name", "column_name", "column_position", "rows", "nulls", "blank_strings")


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column of every input table."""
    parts = [null_profile(t, read_table(spark, data_dir, t)) for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows of a table (nulls equal, arrays by element)."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows in every input table."""
    parts = [duplicate_counts(t, read_table(spark, data_dir, t)) for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

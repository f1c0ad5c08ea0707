"""Folders of CSV files without declared types: every column's type is found from its values, all files of the same width in one scan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.session import ensure_checkpoint_dir
from tablework.sources.files import EXACT_CSV_READ, csv_paths

_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^-?Infinity$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"


_FITTING = {
    "int": ["int"], "bigint": ["int", "bigint"], "double": ["int", "bigint", "double"], "date": ["date"],
    "timestamp": ["date", "timestamp"], "boolean": ["boolean"],
}
"""The types of columns, the narrowest first, each with the kinds of values that fit it."""


def _kind(text: Column) -> Column:
    """The narrowest type that a text is a value of; null for missing values.

    Patterns go first, since a cast that fails raises and catches an error inside.
    """
    whole, number = text.rlike("^-?[0-9]+$"), text.try_cast("bigint")
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(text.contains(","), "string")  # spares the patterns: no other type has commas
        .when(whole & number.between(-2**31, 2**31 - 1), "int")
        .when(whole & number.isNotNull(), "bigint")
        .when(text.rlike(_NUMBER), "double")
        .when(text.rlike(_DATE + "$") & text.try_cast("date").isNotNull(), "date")
        .when(text.rlike(_DATE + _TIME) & text.try_cast("timestamp_ntz").isNotNull(), "timestamp")
        .when(F.lower(text).isin("true", "false"), "boolean")
        .otherwise("string")
    )


def _headers(spark: SparkSession, folder: str) -> dict[str, tuple[str, list[str]]]:
    """Path and column names of every file, by the file's name; only first lines are read."""
    return {name: (path, spark.read.options(**EXACT_CSV_READ).csv(path).columns) for name, path in csv_paths(spark, folder).items()}


def _count_kinds(spark: SparkSession, paths: list[str], width: int) -> DataFrame:
    """How many values of each kind every file under ``paths`` has in each of its ``width`` columns.

    With as many names as columns, since Spark's reader raises and catches an error for each cell that a row lacks.
    """
    texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    return (
        spark.read.schema(texts).options(**EXACT_CSV_READ).csv(paths)
        .select(F.col("_metadata.file_path").alias("path"), F.transform(F.array(*texts.names), _kind).alias("kinds"))
        .select("path", F.posexplode("kinds").alias("place", "kind"))
        .groupBy("path", "place", "kind").agg(F.count("*").alias("n"))
    )


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """A row per file and column: its ``type``, and how many ``rows`` and ``filled`` values there are.

    The type is the first of int, bigint, double, date, timestamp and boolean that fits every filled value, else string.
    Empty cells and empty text are missing values. White space around a value makes it text.
    """
    headers = _headers(spark, folder)
    schema = "table_name string, column_name string, column_position int"
    names = spark.createDataFrame([(name, column, i) for name, (_, columns) in headers.items() for i, column in enumerate(columns, 1)], schema)
    widths: dict[int, list[str]] = {}
    for path, columns in headers.values():
        widths.setdefault(len(columns), []).append(path)
    if not any(widths):
        return names.select("*", F.lit("string").alias("type"), F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("bigint").alias("filled"))
    kinds = reduce(DataFrame.unionByName, [_count_kinds(spark, paths, width) for width, paths in widths.items() if width])
    table = F.regexp_extract(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), r"([^/]*)\.csv(/[^/]*)?$", 1)

    def number(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    found = kinds.groupBy(table.alias("table_name"), (F.col("place") + 1).alias("column_position")).agg(
        F.sum("n").alias("rows"), number(F.col("kind").isNotNull()).alias("filled"),
        *[number(F.col("kind").isin(fitting)).alias(f"_{type_}") for type_, fitting in _FITTING.items()])
    type_ = F.coalesce(*[F.when((F.col("filled") > 0) & (F.col(f"_{t}") == F.col("filled")), t) for t in _FITTING], F.lit("string"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "filled")]
    return names.join(found, ["table_name", "column_position"], "left").select(
        "table_name", "column_name", "column_position", type_.alias("type"), *counts)


def typed_csv_tables(spark: SparkSession, folder: str, types: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every CSV file under ``folder`` as a table with the types found, by the file's name.

    ``types`` is what :func:`csv_column_types` returned, if it is at hand. Only a row per column reaches the driver.
    """
    known: dict[str, list] = {}
    for row in (types or csv_column_types(spark, folder)).orderBy("column_position").collect():
        known.setdefault(row["table_name"], []).append(row)
    tables = {}
    for name, path in csv_paths(spark, folder).items():
        columns = known.get(name, [])
        texts = T.StructType([T.StructField(f"c{c['column_position']}", T.StringType()) for c in columns])
        rows = spark.read.schema(texts).options(**EXACT_CSV_READ).csv(path)
        kinds = {"timestamp": "timestamp_ntz"}
        tables[name] = rows.select(*[
            F.when(F.col(t) != "", F.col(t)).cast(kinds.get(c["type"], c["type"])).alias(c["column_name"]) for t, c in zip(texts.names, columns)])
    return tables


def import_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Offer every CSV file under ``folder`` as a view with its name and typed columns; returns the types."""
    ensure_checkpoint_dir(spark)
    types = csv_column_types(spark, folder).checkpoint()
    for name, table in typed_csv_tables(spark, folder, types).items():
        table.createOrReplaceTempView(f"`{name}`")
    return types

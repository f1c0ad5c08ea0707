"""Delimited text tables: a folder of CSV files read as separate tables, and CSV reports."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


EXACT_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
"""Options under which CSV keeps every text: outer spaces, quotes and, apart from null, empty text."""
EXACT_CSV_READ = EXACT_CSV | {"multiLine": True, "lineSep": "\n", "nullValue": "\x01"}
"""The same for reading: cells may hold line breaks, and only cells without quotes are null. (The
marker for null in Spark's reader is a character that texts don't hold.)"""


def csv_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """The path of every ``*.csv`` file under ``folder``, by its name without the ending.

    A folder whose name ends in ``.csv``, as Spark writes it, counts as one file. Listing uses the ``binaryFile``
    source without reading contents, so only file names reach the driver.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True).load(folder)
        .select(F.regexp_extract("path", r"^(.*?\.csv)(/[^/]*)?$", 1).alias("path")).distinct()
    )
    paths = sorted(r["path"] for r in listing.collect())
    return {os.path.splitext(os.path.basename(path))[0]: path for path in paths}


def csv_tables(
    spark: SparkSession,
    folder: str,
    sep: str = ",",
    schemas: dict[str, T.StructType] | None = None,
    header: bool = True,
    options: dict[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Every ``*.csv`` file under ``folder`` as its own table, keyed by file stem.

    A folder whose name ends in ``.csv``, as Spark writes it, is one table of all its parts.
    Tables with a declared schema are read with it; the others infer column types, each in a scan of its
    own (see ``typed_csv`` for many of them). A UTF-8 byte-order mark at the start of a file is ignored.
    """
    tables = {}
    for stem, path in csv_paths(spark, folder).items():
        reader = spark.read.option("header", header).option("sep", sep).option("encoding", "UTF-8")
        reader = reader.options(**(options or {}))
        schema = (schemas or {}).get(stem)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        tables[stem] = reader.csv(path)
    return tables


def write_checked(rows: DataFrame, valid: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` in one pass, valid and rejected ones apart, and return both as read back.

    They are in the folders ``valid=true`` and ``valid=false`` under ``path``. A row for which ``valid`` is null is rejected.
    """
    spark = rows.sparkSession
    rows.withColumn("valid", F.coalesce(valid, F.lit(False))).write.partitionBy("valid").parquet(path)
    written = spark.read.schema(T.StructType([*rows.schema, T.StructField("valid", T.BooleanType())])).parquet(path)
    return written.where("valid").select(rows.columns), written.where("not valid").select(rows.columns)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False,
              sep: str = ",") -> None:
    """Write ``df`` as CSV with a header.

    ``single_file`` funnels all rows through one task to produce one part file, so it is meant
    for small reports only; by default every task writes its own part.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).option("sep", sep).csv(path)

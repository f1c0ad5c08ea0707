"""Catalog tables that are replaced as a whole, without a moment at which readers find none or half of one.

A release is written to a folder of its own. Only when it is complete does the table's location change to
that folder, which the catalog does in one step; until then, and after a failure, readers find the release before.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_release(rows: DataFrame, table: str, folder: str, release: str, source: str = "orc") -> DataFrame:
    """Write ``rows`` under ``folder`` and let ``table`` read them from then on; returns the table.

    The first release creates the table. The next ones must have its columns. Earlier releases stay in their folders,
    which may be deleted once no reader still uses them.
    """
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists and (held := spark.table(table).dtypes) != rows.dtypes:
        raise ValueError(f"{table} has the columns {held}, the release {rows.dtypes}")
    location = f"{folder.rstrip('/')}/release={release}/{uuid.uuid4().hex}"
    rows.write.format(source).save(location)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.catalog.createTable(table, location, source, rows.schema)
    return spark.table(table)


def published_release(spark: SparkSession, table: str) -> str | None:
    """The release that readers of ``table`` find, if there is one."""
    if not spark.catalog.tableExists(table):
        return None
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    found = re.search(r"/release=([^/]*)/[^/]*$", location)
    return found and found[1]

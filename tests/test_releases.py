"""Tables that are replaced as a whole, and running sums in any order."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablework.operators.running import running_sums
from tablework.plans import mileage
from tablework.sources.releases import publish_release, published_release
from tests.tables import reading, write_tables


def test_a_failed_release_leaves_the_old_table(spark):
    folder, table = tempfile.mkdtemp(prefix="releases-", dir="/tmp"), "released_numbers"
    numbers = spark.range(10).select("id", (F.col("id") * 2).alias("twice"))
    assert published_release(spark, table) is None
    assert publish_release(numbers, table, folder, "one").count() == 10
    broken = numbers.withColumn("twice", F.when(F.col("id") == 9, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("twice")))
    with pytest.raises(Exception, match="stop"):
        publish_release(broken, table, folder, "two")
    assert published_release(spark, table) == "one" and spark.table(table).count() == 10
    # a release may be derived from the table that it replaces
    publish_release(spark.table(table).where("id > 3"), table, folder, "two")
    assert published_release(spark, table) == "two"
    assert sorted(r.id for r in spark.table(table).collect()) == [4, 5, 6, 7, 8, 9]
    with pytest.raises(ValueError, match="columns"):
        publish_release(numbers.drop("twice"), table, folder, "three")
    assert spark.table(table).count() == 6
    spark.sql(f"DROP TABLE {table}")


def test_running_sums_share_out_a_frequent_value(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50).cast("int").alias("k"), F.col("id").alias("v"),
        (F.col("id") % 11).alias("w"))
    got = running_sums(rows, [F.desc("k")], {"v": "vs", "w": "ws"})
    tie = F.xxhash64("k", "v", "w")
    whole = Window.orderBy(F.desc("k"), tie).rowsBetween(Window.unboundedPreceding, 0)
    want = rows.select("*", F.sum("v").over(whole).alias("vs"), F.sum("w").over(whole).alias("ws"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    ranges = rows.withColumn("_tie", tie).repartitionByRange(8, F.desc("k"), "_tie").groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in ranges.collect()) < 1000  # the frequent value has 2,700 rows
    assert running_sums(rows.limit(0), ["k"], {"v": "vs"}).count() == 0


def test_distance_concentration(spark):
    d = write_tables(spark, {"vehicle_km_readings": [
        reading("a", a1_e="50"), reading("b", a1_e="20"), reading("c", a1_e="20"), reading("d", a1_e="10"), reading("e", a1_e="0")]})
    got = {r["targa_hmac"]: tuple(r)[1:] for r in mileage.distance_concentration(spark, d).collect()}
    assert got == {"a": (50.0, 1, 0.25, 0.5), "b": (20.0, 2, 0.75, 0.9), "c": (20.0, 2, 0.75, 0.9), "d": (10.0, 4, 1.0, 1.0)}

"""Vehicle registry jobs: reconcile owner counts with registrations and check both.

``owner_counts`` holds owners by sex per province, vehicle type and reference date;
``registration_counts`` holds registrations by age band for the same keys plus a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.operators.reconcile import reconcile_totals
from tablework.sources.files import write_checked
from tablework.sources.tables import BANDS, read_table
from tablework.session import run_dir

KEY = ["tipo_veicolo", "provincia", "data_riferimento"]
BAND_COLUMNS = [f"fascia_anno_immatric_{b}" for b in BANDS]


def registry_gap(
    owners: DataFrame, registrations: DataFrame, vehicle_type: str = "MOTOVEICOLO"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Registrations minus owners for one vehicle type, summed over all reference dates."""
    keys = ["tipo_veicolo", "provincia"]
    pick = F.col("tipo_veicolo") == vehicle_type
    return reconcile_totals(
        owners.where(pick), registrations.where(pick), keys, ["femmine", "maschi"], "totale"
    )


def registry_gap_report(
    spark: SparkSession, data_dir: str, vehicle_type: str = "MOTOVEICOLO"
) -> DataFrame:
    """Write the per-key owner and registration totals and the one-row gap; return the gap."""
    owners = read_table(spark, data_dir, "owner_counts")
    registrations = read_table(spark, data_dir, "registration_counts")
    diff, owner_totals, registration_totals = registry_gap(owners, registrations, vehicle_type)
    out = run_dir(spark, "registry_gap_report")
    owner_totals.write.mode("overwrite").parquet(f"{out}/owner_totals")
    registration_totals.write.mode("overwrite").parquet(f"{out}/registration_totals")
    diff.write.mode("overwrite").parquet(f"{out}/difference")
    return spark.read.parquet(f"{out}/difference")


def registry_gap_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner and registration totals per type, province and date, keys from either side."""
    owners = (
        read_table(spark, data_dir, "owner_counts")
        .groupBy(*KEY)
        .agg(
            (F.coalesce(F.sum("femmine"), F.lit(0)) + F.coalesce(F.sum("maschi"), F.lit(0)))
            .alias("owners_total")
        )
    )
    registrations = (
        read_table(spark, data_dir, "registration_counts")
        .groupBy(*KEY)
        .agg(F.sum("totale").alias("registrations_total"))
    )
    joined = owners.join(registrations, KEY, "full_outer")
    return joined.select(
        *KEY,
        "owners_total",
        "registrations_total",
        (F.col("registrations_total") - F.col("owners_total")).alias("difference"),
    )


def flag_band_totals(registrations: DataFrame) -> DataFrame:
    """Add ``band_sum`` and ``reason`` (null for a valid row)."""
    any_null = F.lit(False)
    total = F.lit(0).cast("bigint")
    for c in BAND_COLUMNS:
        any_null = any_null | F.col(c).isNull()
        total = total + F.col(c).cast("bigint")
    reason = F.when(any_null, F.lit("null_band")).when(
        total != F.col("totale"), F.lit("total_mismatch")
    )
    return registrations.withColumns(
        {"band_sum": F.when(~any_null, total), "reason": reason}
    )


def registry_band_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine registration rows whose total is not the sum of the age bands."""
    flagged = flag_band_totals(read_table(spark, data_dir, "registration_counts"))
    path = f"{run_dir(spark, 'registry_band_validation')}/registrations"
    _, rejected = write_checked(flagged, F.col("reason").isNull(), path)
    return rejected


def registry_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each registration-age band per type, province and date.

    One aggregate produces the eight band sums side by side; the unpivot and the share need
    no further shuffle.
    """
    regs = read_table(spark, data_dir, "registration_counts")
    sums = regs.groupBy(*KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(b) for c, b in zip(BAND_COLUMNS, BANDS)]
    )
    total = sum((F.col(f"`{b}`") for b in BANDS[1:]), F.col(f"`{BANDS[0]}`"))
    long = sums.withColumn("_total", total).unpivot(
        [*KEY, "_total"], [f"`{b}`" for b in BANDS], "band", "registrations"
    )
    return long.select(
        *KEY,
        "band",
        F.col("registrations").cast("bigint").alias("registrations"),
        F.when(F.col("_total") != 0, F.col("registrations") / F.col("_total")).alias("share"),
    )


def registry_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vehicles per type and province against the previous reference date."""
    totals = (
        read_table(spark, data_dir, "registration_counts")
        .groupBy(*KEY)
        .agg(F.sum("totale").alias("total"))
    )
    w = Window.partitionBy("tipo_veicolo", "provincia").orderBy("data_riferimento")
    with_prev = totals.withColumn("previous_total", F.lag("total").over(w))
    change = F.col("total") - F.col("previous_total")
    return with_prev.select(
        *KEY,
        "total",
        "previous_total",
        change.alias("change"),
        F.when(F.col("previous_total") != 0, change * 100 / F.col("previous_total")).alias(
            "pct_change"
        ),
    )


def registry_owner_sex_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners by sex per type, province and date, with the female share of known owners.

    Null counts are skipped; the share is null when no owner of either sex is known.
    """
    owners = read_table(spark, data_dir, "owner_counts").groupBy(*KEY).agg(
        F.coalesce(F.sum("femmine"), F.lit(0)).alias("femmine"),
        F.coalesce(F.sum("maschi"), F.lit(0)).alias("maschi"),
    )
    total = F.col("femmine") + F.col("maschi")
    return owners.select(
        *KEY, "femmine", "maschi",
        F.when(total != 0, F.col("femmine") / total).alias("female_share"),
    )

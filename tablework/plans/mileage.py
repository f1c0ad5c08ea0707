"""Vehicle mileage jobs over daily telematics readings.

Readings arrive as one row per plate, file day and vehicle class with ten distance measures
written with a decimal comma. The jobs parse and total them per day, add named subtotals,
turn the daily counter into reset-aware cumulative distance, and report activity, gaps,
lateness and data quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.numbers import parse_decimal_comma
from tablework.operators.counters import (
    DAY_KEYS,
    SERIES_KEYS,
    SUBTOTALS,
    daily_measures,
    measure_subtotals,
    reset_aware_cumulative,
    to_doubles,
)
from tablework.operators.ranking import top_k_with_ties
from tablework.operators.running import bucketed_running_sum, grand_total, running_sums
from tablework.sources.files import write_checked
from tablework.sources.releases import publish_release
from tablework.sources.tables import MEASURES, SCHEMAS, read_table
from tablework.session import ensure_checkpoint_dir, run_dir

READINGS = "vehicle_km_readings"
KM_COLUMNS = [f"Km_{m}" for m in MEASURES]
SUBTOTAL_COLUMNS = list(SUBTOTALS)
CUMULATIVE_COLUMNS = ["diff_km_negativi", "diff_km_prev_day", "km_tot_cumulati"]

# Measures tested for activity in each zone; zone 1 never tests a1_u_noeco.
ZONE2_MEASURES = ["a2_a_eco", "a2_u_eco", "a2_e", "a2_u_noeco", "a2_a_noeco"]
ZONE1_MEASURES = ["a1_a_eco", "a1_u_eco", "a1_e", "a1_a_noeco"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


# ---------------------------------------------------------------- daily measures and series


def daily_km_exact(readings: DataFrame) -> DataFrame:
    """Ten rounded daily measures per five keys, as exact decimals."""
    return daily_measures(readings, DAY_KEYS, MEASURES)


def subtotals_exact(readings: DataFrame) -> DataFrame:
    return measure_subtotals(daily_km_exact(readings))


def cumulative_exact(readings: DataFrame, with_previous_day: bool = False) -> DataFrame:
    """Reset-aware cumulative distance per series, decimals kept exact."""
    out = reset_aware_cumulative(subtotals_exact(readings), SERIES_KEYS, "di_datafile", "Km_tot")
    if with_previous_day:
        w = Window.partitionBy(*SERIES_KEYS).orderBy("di_datafile")
        out = out.withColumn("previous_day", F.lag("di_datafile").over(w))
    return out


def daily_vehicle_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the decimal-comma readings and total each measure per vehicle, day and class."""
    return to_doubles(daily_km_exact(_readings(spark, data_dir)), KM_COLUMNS)


def km_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures plus the twelve named subtotals."""
    return to_doubles(subtotals_exact(_readings(spark, data_dir)), KM_COLUMNS + SUBTOTAL_COLUMNS)


def reset_aware_cumulative_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative distance per vehicle series from a counter that can dip or reset."""
    out = cumulative_exact(_readings(spark, data_dir))
    return to_doubles(out, KM_COLUMNS + SUBTOTAL_COLUMNS + CUMULATIVE_COLUMNS)


def mileage_history(readings: DataFrame) -> DataFrame:
    """The 30-column cumulative distance table as doubles."""
    return to_doubles(
        cumulative_exact(readings), KM_COLUMNS + SUBTOTAL_COLUMNS + CUMULATIVE_COLUMNS
    )


def save_mileage_history(
    spark: SparkSession, source_table: str, target_table: str, folder: str, release: str = "latest"
) -> DataFrame:
    """Read readings by table name and replace ``target_table`` (ORC) with their history.

    Its files go to a new folder under ``folder``; readers keep the old table until the new one is complete.
    """
    needed = [f.name for f in SCHEMAS[READINGS].fields if f.name not in ("data_attivazione", "loaded_at")]
    readings = spark.table(source_table).select(*needed)
    return publish_release(mileage_history(readings), target_table, folder, release)


def mileage_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative distance table and save it as an ORC catalog table."""
    _readings(spark, data_dir).createOrReplaceTempView(READINGS)
    return save_mileage_history(spark, READINGS, "mileage_history", run_dir(spark, "mileage_history_table"))


def counter_resets(readings: DataFrame) -> DataFrame:
    """Series rows whose counter dropped by more than 100 km (a reset)."""
    rows = cumulative_exact(readings).where(F.col("diff_km_negativi") < -100)
    out = rows.select(
        *DAY_KEYS,
        (F.col("Km_tot") - F.col("diff_km_negativi")).alias("previous_km_tot"),
        "Km_tot",
    )
    return to_doubles(out, ["previous_km_tot", "Km_tot"])


def counter_reset_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detected counter reset, with the counter before and after."""
    return counter_resets(_readings(spark, data_dir))


def implausible_increments(
    spark: SparkSession, data_dir: str, limit_km: float = 1500
) -> DataFrame:
    """Reset-aware daily increments above ``limit_km``, with days since the previous reading."""
    rows = cumulative_exact(_readings(spark, data_dir), with_previous_day=True)
    out = rows.where(F.col("diff_km_prev_day") > limit_km).select(
        *DAY_KEYS,
        F.col("diff_km_prev_day").cast("double").alias("diff_km_prev_day"),
        F.date_diff("di_datafile", "previous_day").cast("int").alias("days_since_previous"),
    )
    return out


def milestones_of(readings: DataFrame, step: int = 10_000) -> DataFrame:
    """Days on which a vehicle series passed another multiple of ``step`` km.

    ``passed`` counts the multiples first reached that day; ``days_since_last`` runs from the
    series' previous milestone day, or from its first day. All windows share the series'
    partitioning and order, so they add no shuffle to the cumulative distance.
    """
    series = Window.partitionBy(*SERIES_KEYS).orderBy("di_datafile")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    km = F.col("km_tot_cumulati")
    day = F.col("di_datafile")
    rows = (
        cumulative_exact(readings)
        .select(*DAY_KEYS, "km_tot_cumulati")
        # the remainder is exact, where a quotient would be rounded
        .withColumn("milestone_km", (km - km % F.lit(step)).cast("bigint"))
        .withColumn("_before", F.greatest(F.max("milestone_km").over(earlier), F.lit(0)))
        .withColumn("_reached", F.col("milestone_km") > F.col("_before"))
        .withColumn(
            "_since",
            F.coalesce(
                F.last(F.when(F.col("_reached"), day), ignorenulls=True).over(earlier),
                F.first(day).over(series),
            ),
        )
    )
    return rows.where("_reached").select(
        *SERIES_KEYS,
        "di_datafile",
        "milestone_km",
        ((F.col("milestone_km") - F.col("_before")) / step).cast("bigint").alias("passed"),
        km.cast("double").alias("km_tot_cumulati"),
        F.date_diff("di_datafile", "_since").alias("days_since_last"),
    )


def km_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which each vehicle series passed another full 10,000 km."""
    return milestones_of(_readings(spark, data_dir))


def monthly_km_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset-aware distance per calendar month and vehicle class, with active plates."""
    rows = cumulative_exact(_readings(spark, data_dir))
    return (
        rows.withColumn("month", F.trunc("di_datafile", "month"))
        .groupBy("month", *SERIES_KEYS[1:])
        .agg(
            F.sum("diff_km_prev_day").cast("double").alias("km"),
            F.count_distinct(
                F.when(F.col("diff_km_prev_day") > 0, F.col("targa_hmac"))
            ).alias("vehicles"),
        )
    )


def top_vehicles_by_km(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` plates with the most reset-aware distance per category, ties kept."""
    rows = cumulative_exact(_readings(spark, data_dir))
    per_plate = rows.groupBy("categoria_veicolo", "targa_hmac").agg(
        F.sum("diff_km_prev_day").alias("km")
    )
    top = top_k_with_ties(per_plate, ["categoria_veicolo"], "km", k)
    return top.select("categoria_veicolo", "targa_hmac", F.col("km").cast("double"), "rank")


def concentration(plates: DataFrame) -> DataFrame:
    """For each of ``plates`` with ``km`` above 0: its rank, and the shares of plates and km at its km or above."""
    ensure_checkpoint_dir(plates.sparkSession)
    driven = plates.where(F.col("km") > 0).select("targa_hmac", "km").checkpoint()
    levels = driven.groupBy("km").agg(F.count("*").alias("plates"), F.sum("km").alias("total"))
    running = running_sums(levels, [F.desc("km")], {"plates": "plates_above", "total": "km_above"})
    fleet = driven.agg(F.count("*").alias("fleet"), F.sum("km").cast("double").alias("fleet_km"))
    return driven.join(running, "km").crossJoin(F.broadcast(fleet)).select(
        "targa_hmac",
        F.col("km").cast("double").alias("km"),
        (F.col("plates_above") - F.col("plates") + 1).alias("rank"),
        (F.col("plates_above") / F.col("fleet")).alias("vehicle_share"),
        (F.col("km_above").cast("double") / F.col("fleet_km")).alias("km_share"),
    )


def distance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of all kilometres the most-driven vehicles make up, at every vehicle's distance."""
    rows = cumulative_exact(_readings(spark, data_dir))
    return concentration(rows.groupBy("targa_hmac").agg(F.sum("diff_km_prev_day").alias("km")))


def approx_km_quantiles_by_class(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 95th percentile of positive daily increments per class.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks;
    ``accuracy`` 10000 gives a rank error of 1/10000.
    """
    rows = cumulative_exact(_readings(spark, data_dir)).where(F.col("diff_km_prev_day") > 0)
    inc = F.col("diff_km_prev_day").cast("double")
    q = F.percentile_approx(inc, [0.5, 0.95], accuracy)
    return (
        rows.groupBy("categoria_veicolo", "alimentazione_veicolo")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "categoria_veicolo",
            "alimentazione_veicolo",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
        )
    )


def eco_share_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eco share of distance per emission class, from each series' latest daily row."""
    rows = subtotals_exact(_readings(spark, data_dir))
    latest = rows.groupBy(*SERIES_KEYS).agg(
        F.max_by("Km_tot_eco", "di_datafile").alias("eco"),
        F.max_by("Km_tot_noeco", "di_datafile").alias("noeco"),
    )
    per_class = latest.groupBy("classe_ambientale").agg(
        F.count("*").alias("series"),
        F.sum("eco").alias("eco_km"),
        F.sum("noeco").alias("noeco_km"),
    )
    total = F.col("eco_km") + F.col("noeco_km")
    # The sums stay exact; the share divides their double values, so decimal division does not
    # round it to a fixed scale first.
    share = F.col("eco_km").cast("double") / total.cast("double")
    return per_class.select(
        "classe_ambientale",
        "series",
        F.col("eco_km").cast("double").alias("eco_km"),
        F.col("noeco_km").cast("double").alias("noeco_km"),
        F.when(total != 0, share).alias("eco_share"),
    )


# ---------------------------------------------------------------- activity


def _parsed_positive(measures: list[str]):
    cond = F.lit(False)
    for m in measures:
        cond = cond | (F.coalesce(parse_decimal_comma(m), F.lit(0)) > 0)
    return cond


def zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activated readings that show travel in each zone, per vehicle, day and class."""
    readings = _readings(spark, data_dir).where(F.col("data_attivazione").isNotNull())
    return (
        readings.groupBy(*DAY_KEYS)
        .agg(
            F.count_if(_parsed_positive(ZONE2_MEASURES)).alias("veicoli_attivi_a2"),
            F.count_if(_parsed_positive(ZONE1_MEASURES)).alias("veicoli_attivi_a1"),
        )
        .withColumn(
            "veicoli_attivi_totali", F.col("veicoli_attivi_a2") + F.col("veicoli_attivi_a1")
        )
    )


def _active_plate_days(readings: DataFrame) -> DataFrame:
    return readings.where(
        F.col("data_attivazione").isNotNull() & _parsed_positive(MEASURES)
    ).select("di_datafile", "targa_hmac")


def active_vehicles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct active plates per file day."""
    return (
        _active_plate_days(_readings(spark, data_dir))
        .groupBy("di_datafile")
        .agg(F.count_distinct("targa_hmac").alias("active_vehicles"))
    )


def approx_active_vehicles_per_day(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct active plates per file day (no distinct shuffle)."""
    return (
        _active_plate_days(_readings(spark, data_dir))
        .groupBy("di_datafile")
        .agg(F.approx_count_distinct("targa_hmac", rsd).alias("active_vehicles_approx"))
    )


# ---------------------------------------------------------------- category totals


def _category_day_totals(readings: DataFrame) -> DataFrame:
    def pair(a: str, b: str):
        return F.coalesce(parse_decimal_comma(a), F.lit(0)) + F.coalesce(
            parse_decimal_comma(b), F.lit(0)
        )

    sums = (
        readings.groupBy("di_datafile", "categoria_veicolo").agg(
            F.sum(pair("a1_a_eco", "a1_a_noeco")).alias("km_a1"),
            F.sum(pair("a2_a_eco", "a2_a_noeco")).alias("km_a2"),
            F.sum(pair("a1_u_eco", "a1_u_noeco")).alias("km_u1"),
            F.sum(pair("a2_u_eco", "a2_u_noeco")).alias("km_u2"),
        )
    )
    return sums.withColumns(
        {
            "km_tot": F.col("km_a1") + F.col("km_a2") + F.col("km_u1"),
            "km_tot_a": F.col("km_a1") + F.col("km_a2"),
            "km_tot_u": F.col("km_u1") + F.col("km_u2"),
        }
    )


_CATEGORY_COLUMNS = ["km_a1", "km_a2", "km_u1", "km_u2", "km_tot", "km_tot_a", "km_tot_u",
                     "km_cumulati"]


def daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per file day and category, with the grand total of ``km_tot`` on every row."""
    # one row per day and category; kept, so that the readings are scanned once for both uses
    ensure_checkpoint_dir(spark)
    days = _category_day_totals(_readings(spark, data_dir)).checkpoint()
    totals = grand_total(days, "km_tot", "km_cumulati")
    return to_doubles(totals, _CATEGORY_COLUMNS)


def daily_category_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per file day and category, with a running total in day, category order."""
    ensure_checkpoint_dir(spark)
    totals = bucketed_running_sum(
        _category_day_totals(_readings(spark, data_dir)).checkpoint(),
        ["di_datafile", "categoria_veicolo"],
        "km_tot",
        "km_cumulati",
        bucket=F.trunc("di_datafile", "month"),
    )
    return to_doubles(totals, _CATEGORY_COLUMNS)


# ---------------------------------------------------------------- gaps, classes, lateness


def reading_gaps_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing file days inside each vehicle series."""
    days = _readings(spark, data_dir).select(*SERIES_KEYS, "di_datafile").distinct()
    w = Window.partitionBy(*SERIES_KEYS).orderBy("di_datafile")
    with_prev = days.withColumn("_prev", F.lag("di_datafile").over(w))
    gaps = with_prev.where(F.date_diff("di_datafile", "_prev") > 1)
    return gaps.select(
        *SERIES_KEYS,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("di_datafile", 1).alias("gap_end"),
        (F.date_diff("di_datafile", "_prev") - 1).cast("int").alias("missing_days"),
    )


def daily_km_gaps_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every calendar day of a series; what was driven over missing days is shared equally among them."""
    rows = cumulative_exact(_readings(spark, data_dir), with_previous_day=True)
    day, shared = F.col("di_datafile"), F.coalesce(F.date_diff("di_datafile", "previous_day"), F.lit(1))
    each = rows.select(
        *SERIES_KEYS, "di_datafile", (F.col("diff_km_prev_day").cast("double") / shared).alias("km"), shared.alias("shared_days"),
        F.explode(F.sequence(F.date_sub(day, shared - 1), day)).alias("day"))
    return each.select(*SERIES_KEYS, "day", "km", "shared_days", (F.col("day") == day).alias("measured"))


def missing_days_fleetwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days between the first and last file day with no reading at all."""
    days = _readings(spark, data_dir).select("di_datafile").distinct()
    bounds = days.agg(F.min("di_datafile").alias("lo"), F.max("di_datafile").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("missing_day")
    )
    return calendar.join(
        days.withColumnRenamed("di_datafile", "missing_day"), "missing_day", "left_anti"
    )


def vehicle_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a plate's set of emission classes differs from its previous day."""
    per_day = (
        _readings(spark, data_dir)
        .groupBy("targa_hmac", "di_datafile")
        .agg(F.array_sort(F.collect_set("classe_ambientale")).alias("classes"))
    )
    w = Window.partitionBy("targa_hmac").orderBy("di_datafile")
    with_prev = per_day.withColumn("previous_classes", F.lag("classes").over(w))
    return with_prev.where(
        F.col("previous_classes").isNotNull() & (F.col("previous_classes") != F.col("classes"))
    ).select(
        "targa_hmac",
        F.col("di_datafile").alias("change_date"),
        "previous_classes",
        "classes",
    )


def late_file_report(spark: SparkSession, data_dir: str, lateness_days: int = 7) -> DataFrame:
    """Row counts, late rows and largest delay per file day."""
    delay = F.date_diff(F.to_date("loaded_at"), "di_datafile")
    return (
        _readings(spark, data_dir)
        .withColumn("_delay", delay)
        .groupBy("di_datafile")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_delay") >= lateness_days).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


# ---------------------------------------------------------------- validation and storage


def flag_bad_measures(readings: DataFrame) -> DataFrame:
    """Add ``bad_measures``: names of measures holding text that does not read as a number."""
    flags = [
        F.when(F.col(m).isNotNull() & parse_decimal_comma(m).isNull(), F.lit(m)) for m in MEASURES
    ]
    return readings.withColumn(
        "bad_measures", F.filter(F.array(*flags), lambda x: x.isNotNull())
    )


def mileage_reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings whose measures cannot be read as numbers."""
    flagged = flag_bad_measures(_readings(spark, data_dir))
    path = f"{run_dir(spark, 'mileage_reading_validation')}/readings"
    _, rejected = write_checked(flagged, F.size("bad_measures") == 0, path)
    return rejected


def dedup_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row with ``copies``; nulls compare equal. Map-side combined."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def mileage_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings with exact repeats collapsed, keeping how many copies arrived."""
    path = f"{run_dir(spark, 'mileage_dedup_readings')}/readings"
    dedup_with_copies(_readings(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def archive_by_month(readings: DataFrame, path: str) -> DataFrame:
    """Store distinct readings partitioned by file month; replace only the months written.

    The write sorts each task's rows by month, so a task keeps one open file at a time and
    no month is funnelled through a single task.
    """
    spark = readings.sparkSession
    distinct = readings.distinct().withColumn("month", F.trunc("di_datafile", "month"))
    (
        distinct.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )
    schema = T.StructType([*SCHEMAS[READINGS].fields, T.StructField("month", T.DateType())])
    archived = spark.read.schema(schema).parquet(path)
    return archived.groupBy("month").agg(F.count("*").alias("rows"))


def mileage_partitioned_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated readings by file month and describe the archive."""
    path = f"{run_dir(spark, 'mileage_partitioned_archive')}/archive"
    return archive_by_month(_readings(spark, data_dir), path)


def stratified_reading_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Keep every reading independently with probability ``fraction`` (Bernoulli sample).

    Independent per-row sampling gives every category the same expected share without
    listing the categories first. A hash of the seed and the row's place in its file decides, so
    the sample is the same on any number of cores.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return _readings(spark, data_dir).where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def vehicle_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle series: covered days, reset-aware distance, resets and dips.

    A fleet overview built from the same daily rows as the cumulative table: first and last
    file day, days with a reading, total increments, counter resets (drops of more than 100 km)
    and dips (drops of at most 100 km).
    """
    rows = cumulative_exact(_readings(spark, data_dir))
    delta = F.col("diff_km_negativi")
    return rows.groupBy(*SERIES_KEYS).agg(
        F.min("di_datafile").alias("first_day"),
        F.max("di_datafile").alias("last_day"),
        F.count("*").alias("days"),
        F.sum("diff_km_prev_day").cast("double").alias("km"),
        F.count_if(delta < -100).alias("resets"),
        F.count_if((delta < 0) & (delta >= -100)).alias("dips"),
    )


def monthly_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active plates per calendar month and vehicle category.

    A plate is active in a month when one of its readings that month has an activation date
    and a positive parsed measure. Plates are deduplicated per month map-side before the count.
    """
    active = _readings(spark, data_dir).where(
        F.col("data_attivazione").isNotNull() & _parsed_positive(MEASURES)
    )
    return (
        active.select(F.trunc("di_datafile", "month").alias("month"), "categoria_veicolo",
                      "targa_hmac")
        .groupBy("month", "categoria_veicolo")
        .agg(F.count_distinct("targa_hmac").alias("active_vehicles"))
    )

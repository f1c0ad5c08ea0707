"""Daily distance measures and reset-aware cumulative distance.

The readings of a vehicle are one row per plate, file day and class, with ten distance
measures held as decimal-comma text. The measures of a day add up to a counter that mostly
rises, sometimes dips and occasionally resets to near zero.

Plan shape: one hash aggregate on the five keys (partial aggregation runs map-side, so a
plate that holds a large share of all rows is combined before the shuffle), then one window
partitioned by the four series keys. After aggregation a series holds at most one row per
day, so no window partition grows with the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.functions.numbers import parse_decimal_comma

SERIES_KEYS = ["targa_hmac", "categoria_veicolo", "alimentazione_veicolo", "classe_ambientale"]
DAY_KEYS = ["targa_hmac", "di_datafile", "categoria_veicolo", "alimentazione_veicolo",
            "classe_ambientale"]

# Named subtotals of the ten daily measures (without the Km_ prefix of the inputs).
SUBTOTALS: dict[str, list[str]] = {
    "Km_tot_eco": ["a1_u_eco", "a1_a_eco", "a2_u_eco", "a2_a_eco"],
    "Km_tot_noeco": ["a1_a_noeco", "a1_u_noeco", "a2_u_noeco", "a2_a_noeco"],
    "Km_tot_a1": ["a1_u_eco", "a1_a_noeco", "a1_u_noeco", "a1_a_eco", "a1_e"],
    "Km_tot_a2": ["a2_e", "a2_u_eco", "a2_u_noeco", "a2_a_noeco", "a2_a_eco"],
    "Km_tot_u": ["a1_u_eco", "a1_u_noeco", "a2_u_eco", "a2_u_noeco"],
    "Km_tot_a": ["a1_a_noeco", "a1_a_eco", "a2_a_noeco", "a2_a_eco"],
    "Km_tot_e": ["a1_e", "a2_e"],
    "Km_tot_a1_u": ["a1_u_eco", "a1_u_noeco"],
    "Km_tot_a1_a": ["a1_a_noeco", "a1_a_eco"],
    "Km_tot_a2_u": ["a2_u_eco", "a2_u_noeco"],
    "Km_tot_a2_a": ["a2_a_noeco", "a2_a_eco"],
    "Km_tot": ["a1_u_eco", "a1_a_noeco", "a1_u_noeco", "a1_a_eco", "a1_e",
               "a2_e", "a2_u_eco", "a2_u_noeco", "a2_a_noeco", "a2_a_eco"],
}


def daily_measures(
    readings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    prefix: str = "Km_",
    scale: int = 2,
) -> DataFrame:
    """Parse and total each measure per key; a group whose values are all null totals 0.

    Totals stay exact decimals rounded to ``scale`` places (halves away from zero); call
    :func:`to_doubles` at the edge.
    """
    sums = [
        F.round(F.coalesce(F.sum(parse_decimal_comma(m)), F.lit(0)), scale).alias(f"{prefix}{m}")
        for m in measures
    ]
    return readings.groupBy(*keys).agg(*sums)


def measure_subtotals(
    daily: DataFrame,
    groups: dict[str, Sequence[str]] | None = None,
    prefix: str = "Km_",
    scale: int = 2,
) -> DataFrame:
    """Add named row-wise subtotals of already rounded measures, rounded again."""
    groups = SUBTOTALS if groups is None else groups

    def total(parts: Sequence[str]) -> Column:
        acc = F.col(f"{prefix}{parts[0]}")
        for p in parts[1:]:
            acc = acc + F.col(f"{prefix}{p}")
        return F.round(acc, scale)

    return daily.withColumns({name: total(parts) for name, parts in groups.items()})


def reset_aware_cumulative(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    reset_drop: float = 100,
    delta_col: str = "diff_km_negativi",
    increment_col: str = "diff_km_prev_day",
    cumulative_col: str = "km_tot_cumulati",
    start_value: str | None = None,
    start_total: str | None = None,
) -> DataFrame:
    """Cumulative distance from a counter that can dip or reset.

    ``delta`` is the value minus the previous row's value in ``order`` within ``keys`` (minus
    0 on the first row). The increment is the delta when it is positive, 0 for a dip of at most
    ``reset_drop``, and the whole value after a larger drop (the counter was reset). The
    cumulative column is the running sum of increments. ``order`` must be unique within a
    series; missing days are not filled.

    ``start_value`` and ``start_total`` name columns holding the counter and cumulative
    distance just before the first row, for continuing a series that was computed earlier.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    before = F.lag(v).over(w)
    if start_value is not None:
        before = F.coalesce(before, F.col(start_value))
    delta = v - F.coalesce(before, F.lit(0))
    increment = (
        F.when(F.col(delta_col) > 0, F.col(delta_col))
        .when(F.col(delta_col) >= -reset_drop, F.lit(0))
        .otherwise(v)
    )
    cumulative = F.sum(increment_col).over(running)
    if start_total is not None:
        cumulative = cumulative + F.coalesce(F.col(start_total), F.lit(0))
    return (
        df.withColumn(delta_col, delta)
        .withColumn(increment_col, increment)
        .withColumn(cumulative_col, cumulative)
    )


def to_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast exact decimal columns to doubles for the API edge."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns})

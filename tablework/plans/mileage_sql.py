"""Reference SQL (DuckDB dialect) stating what each mileage job returns.

Tests run these over the same Parquet tables registered as views and compare results with
the Spark jobs. They follow the job definitions literally, without the jobs' plan shapes.
"""

from tablework.sources.tables import MEASURES


def _parsed(col: str) -> str:
    text = f"replace(trim({col}), ',', '.')"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST({text} AS DECIMAL(30,10)) END)"
    )


_KEYS = "targa_hmac, di_datafile, categoria_veicolo, alimentazione_veicolo, classe_ambientale"
_SERIES = "targa_hmac, categoria_veicolo, alimentazione_veicolo, classe_ambientale"

_DAILY_EXACT = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"ROUND(COALESCE(SUM({_parsed(m)}), 0), 2) AS Km_{m}" for m in MEASURES)
    + f" FROM vehicle_km_readings GROUP BY {_KEYS}"
)

_SUBTOTAL_PARTS = {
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
    "Km_tot": list(MEASURES),
}

_SUBTOTALS_EXACT = (
    "SELECT *, "
    + ", ".join(
        f"ROUND({' + '.join('Km_' + p for p in parts)}, 2) AS {name}"
        for name, parts in _SUBTOTAL_PARTS.items()
    )
    + f" FROM ({_DAILY_EXACT})"
)

_CUMULATIVE_EXACT = f"""
SELECT *, SUM(diff_km_prev_day) OVER (PARTITION BY {_SERIES} ORDER BY di_datafile
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS km_tot_cumulati
FROM (
  SELECT *, CASE WHEN diff_km_negativi > 0 THEN diff_km_negativi
                 WHEN diff_km_negativi >= -100 THEN 0
                 ELSE Km_tot END AS diff_km_prev_day
  FROM (
    SELECT *, Km_tot - COALESCE(LAG(Km_tot) OVER (PARTITION BY {_SERIES} ORDER BY di_datafile), 0)
              AS diff_km_negativi,
           LAG(di_datafile) OVER (PARTITION BY {_SERIES} ORDER BY di_datafile) AS previous_day
    FROM ({_SUBTOTALS_EXACT})
  )
)
"""

_KM = [f"Km_{m}" for m in MEASURES]
_ALL_NUMERIC = _KM + list(_SUBTOTAL_PARTS) + ["diff_km_negativi", "diff_km_prev_day",
                                              "km_tot_cumulati"]


def _as_double(cols):
    return ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)


DAILY_VEHICLE_KM_SQL = f"SELECT {_KEYS}, {_as_double(_KM)} FROM ({_DAILY_EXACT})"

KM_SUBTOTALS_SQL = (
    f"SELECT {_KEYS}, {_as_double(_KM + list(_SUBTOTAL_PARTS))} FROM ({_SUBTOTALS_EXACT})"
)

RESET_AWARE_CUMULATIVE_KM_SQL = f"SELECT {_KEYS}, {_as_double(_ALL_NUMERIC)} FROM ({_CUMULATIVE_EXACT})"

COUNTER_RESET_EVENTS_SQL = f"""
SELECT {_KEYS}, CAST(Km_tot - diff_km_negativi AS DOUBLE) AS previous_km_tot,
       CAST(Km_tot AS DOUBLE) AS Km_tot
FROM ({_CUMULATIVE_EXACT}) WHERE diff_km_negativi < -100
"""

IMPLAUSIBLE_INCREMENTS_SQL = f"""
SELECT {_KEYS}, CAST(diff_km_prev_day AS DOUBLE) AS diff_km_prev_day,
       CAST(di_datafile - previous_day AS INTEGER) AS days_since_previous
FROM ({_CUMULATIVE_EXACT}) WHERE diff_km_prev_day > 1500
"""

MONTHLY_KM_BY_CLASS_SQL = f"""
SELECT CAST(date_trunc('month', di_datafile) AS DATE) AS month, categoria_veicolo,
       alimentazione_veicolo, classe_ambientale,
       CAST(SUM(diff_km_prev_day) AS DOUBLE) AS km,
       COUNT(DISTINCT CASE WHEN diff_km_prev_day > 0 THEN targa_hmac END) AS vehicles
FROM ({_CUMULATIVE_EXACT})
GROUP BY 1, 2, 3, 4
"""

TOP_VEHICLES_BY_KM_SQL = f"""
SELECT categoria_veicolo, targa_hmac, CAST(km AS DOUBLE) AS km, CAST(rnk AS INTEGER) AS rank
FROM (
  SELECT *, RANK() OVER (PARTITION BY categoria_veicolo ORDER BY km DESC) AS rnk
  FROM (SELECT categoria_veicolo, targa_hmac, SUM(diff_km_prev_day) AS km
        FROM ({_CUMULATIVE_EXACT}) GROUP BY 1, 2)
) WHERE rnk <= 10
"""

ECO_SHARE_BY_CLASS_SQL = f"""
SELECT classe_ambientale, COUNT(*) AS series, CAST(SUM(eco) AS DOUBLE) AS eco_km,
       CAST(SUM(noeco) AS DOUBLE) AS noeco_km,
       CASE WHEN SUM(eco) + SUM(noeco) <> 0
            THEN CAST(SUM(eco) AS DOUBLE) / CAST(SUM(eco) + SUM(noeco) AS DOUBLE) END AS eco_share
FROM (
  SELECT {_SERIES}, arg_max(Km_tot_eco, di_datafile) AS eco, arg_max(Km_tot_noeco, di_datafile) AS noeco
  FROM ({_SUBTOTALS_EXACT}) GROUP BY {_SERIES}
) GROUP BY classe_ambientale
"""


def _any_positive(cols):
    return "(" + " OR ".join(f"COALESCE({_parsed(c)}, 0) > 0" for c in cols) + ")"


ZONE_ACTIVITY_SQL = f"""
SELECT {_KEYS}, a2 AS veicoli_attivi_a2, a1 AS veicoli_attivi_a1, a2 + a1 AS veicoli_attivi_totali
FROM (
  SELECT {_KEYS},
    COUNT(*) FILTER (WHERE {_any_positive(['a2_a_eco', 'a2_u_eco', 'a2_e', 'a2_u_noeco', 'a2_a_noeco'])}) AS a2,
    COUNT(*) FILTER (WHERE {_any_positive(['a1_a_eco', 'a1_u_eco', 'a1_e', 'a1_a_noeco'])}) AS a1
  FROM vehicle_km_readings WHERE data_attivazione IS NOT NULL GROUP BY {_KEYS}
)
"""

ACTIVE_VEHICLES_PER_DAY_SQL = f"""
SELECT di_datafile, COUNT(DISTINCT targa_hmac) AS active_vehicles
FROM vehicle_km_readings
WHERE data_attivazione IS NOT NULL AND {_any_positive(list(MEASURES))}
GROUP BY di_datafile
"""


def _pair(a, b):
    return f"COALESCE({_parsed(a)}, 0) + COALESCE({_parsed(b)}, 0)"


_CATEGORY_EXACT = f"""
SELECT *, km_a1 + km_a2 + km_u1 AS km_tot, km_a1 + km_a2 AS km_tot_a, km_u1 + km_u2 AS km_tot_u
FROM (
  SELECT di_datafile, categoria_veicolo,
         SUM({_pair('a1_a_eco', 'a1_a_noeco')}) AS km_a1,
         SUM({_pair('a2_a_eco', 'a2_a_noeco')}) AS km_a2,
         SUM({_pair('a1_u_eco', 'a1_u_noeco')}) AS km_u1,
         SUM({_pair('a2_u_eco', 'a2_u_noeco')}) AS km_u2
  FROM vehicle_km_readings GROUP BY 1, 2
)
"""
_CATEGORY_OUT = ["km_a1", "km_a2", "km_u1", "km_u2", "km_tot", "km_tot_a", "km_tot_u", "km_cumulati"]

DAILY_CATEGORY_TOTALS_SQL = f"""
SELECT di_datafile, categoria_veicolo, {_as_double(_CATEGORY_OUT)}
FROM (SELECT *, SUM(km_tot) OVER () AS km_cumulati FROM ({_CATEGORY_EXACT}))
"""

DAILY_CATEGORY_RUNNING_TOTALS_SQL = f"""
SELECT di_datafile, categoria_veicolo, {_as_double(_CATEGORY_OUT)}
FROM (SELECT *, SUM(km_tot) OVER (ORDER BY di_datafile, categoria_veicolo COLLATE "C"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS km_cumulati
      FROM ({_CATEGORY_EXACT}))
"""

READING_GAPS_PER_VEHICLE_SQL = f"""
SELECT {_SERIES}, prev + 1 AS gap_start, di_datafile - 1 AS gap_end,
       CAST(di_datafile - prev - 1 AS INTEGER) AS missing_days
FROM (
  SELECT *, LAG(di_datafile) OVER (PARTITION BY {_SERIES} ORDER BY di_datafile) AS prev
  FROM (SELECT DISTINCT {_SERIES}, di_datafile FROM vehicle_km_readings)
) WHERE di_datafile - prev > 1
"""

MISSING_DAYS_FLEETWIDE_SQL = """
SELECT CAST(d AS DATE) AS missing_day
FROM (SELECT MIN(di_datafile) AS lo, MAX(di_datafile) AS hi FROM vehicle_km_readings) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
WHERE CAST(d AS DATE) NOT IN (SELECT di_datafile FROM vehicle_km_readings)
"""

VEHICLE_CLASS_CHANGES_SQL = """
SELECT targa_hmac, di_datafile AS change_date, previous_classes, classes
FROM (
  SELECT *, LAG(classes) OVER (PARTITION BY targa_hmac ORDER BY di_datafile) AS previous_classes
  FROM (SELECT targa_hmac, di_datafile,
               list_sort(list_distinct(list(classe_ambientale COLLATE "C"))) AS classes
        FROM vehicle_km_readings GROUP BY 1, 2)
) WHERE previous_classes IS NOT NULL AND previous_classes <> classes
"""

LATE_FILE_REPORT_SQL = """
SELECT di_datafile, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - di_datafile >= 7) AS late_rows,
       CAST(MAX(CAST(loaded_at AS DATE) - di_datafile) AS INTEGER) AS max_delay_days
FROM vehicle_km_readings GROUP BY di_datafile
"""

_BAD_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN {m} IS NOT NULL AND {_parsed(m)} IS NULL THEN '{m}' END" for m in MEASURES
) + "], lambda x: x IS NOT NULL)"

MILEAGE_READING_VALIDATION_SQL = f"""
SELECT * FROM (SELECT *, {_BAD_LIST} AS bad_measures FROM vehicle_km_readings)
WHERE len(bad_measures) > 0
"""

MILEAGE_DEDUP_READINGS_SQL = """
SELECT *, COUNT(*) AS copies FROM vehicle_km_readings GROUP BY ALL
"""

MILEAGE_PARTITIONED_ARCHIVE_SQL = """
SELECT CAST(date_trunc('month', di_datafile) AS DATE) AS month, COUNT(*) AS rows
FROM (SELECT DISTINCT * FROM vehicle_km_readings) GROUP BY 1
"""

MILEAGE_INCREMENTAL_UPSERT_SQL = RESET_AWARE_CUMULATIVE_KM_SQL

VEHICLE_SERIES_SUMMARY_SQL = f"""
SELECT {_SERIES}, MIN(di_datafile) AS first_day, MAX(di_datafile) AS last_day, COUNT(*) AS days,
       CAST(SUM(diff_km_prev_day) AS DOUBLE) AS km,
       COUNT(*) FILTER (WHERE diff_km_negativi < -100) AS resets,
       COUNT(*) FILTER (WHERE diff_km_negativi < 0 AND diff_km_negativi >= -100) AS dips
FROM ({_CUMULATIVE_EXACT}) GROUP BY {_SERIES}
"""

MONTHLY_ACTIVE_VEHICLES_SQL = f"""
SELECT CAST(date_trunc('month', di_datafile) AS DATE) AS month, categoria_veicolo,
       COUNT(DISTINCT targa_hmac) AS active_vehicles
FROM vehicle_km_readings
WHERE data_attivazione IS NOT NULL AND {_any_positive(list(MEASURES))}
GROUP BY 1, 2
"""

MILEAGE_HISTORY_REBUILD_CHECK_SQL = f"""
SELECT {_KEYS}, CAST(NULL AS VARCHAR) AS found_in FROM vehicle_km_readings WHERE false
"""

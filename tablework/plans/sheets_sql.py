"""Reference SQL (DuckDB dialect) stating what each cost-sheet job returns."""

_YEARS = list(range(1995, 2016))
_YC = [f"y{y}" for y in _YEARS]

_COMBINED = (
    "SELECT workbook, CAST(ROW_NUMBER() OVER (PARTITION BY workbook ORDER BY sheet, row_ord) - 1"
    " AS INTEGER) AS combined_ord, sheet, row_ord, label, " + ", ".join(_YC)
    + " FROM cost_sheets WHERE label IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _YC)
)

COMBINE_COST_SHEETS_SQL = _COMBINED

_LONG = " UNION ALL ".join(
    f"SELECT workbook, combined_ord, label, {y} AS period, {c} AS value FROM ({_COMBINED})"
    for y, c in zip(_YEARS, _YC)
)

EXPORT_SHEET_BY_YEAR_SQL = f"""
SELECT workbook, CAST(period AS INTEGER) AS period, combined_ord, label,
       CAST(ROUND(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 10)), 0) AS DOUBLE) AS value
FROM ({_LONG})
"""

SHEET_LONG_FORM_SQL = " UNION ALL ".join(
    f"SELECT workbook, sheet, row_ord, label, CAST({y} AS INTEGER) AS period, {c} AS value "
    f"FROM cost_sheets"
    for y, c in zip(_YEARS, _YC)
)

SHEET_PIVOT_MULTI_SQL = (
    "SELECT workbook, label, "
    + ", ".join(f"SUM({c}) AS {c}_sum, COUNT({c}) AS {c}_count" for c in _YC)
    + " FROM cost_sheets WHERE label IS NOT NULL GROUP BY workbook, label"
)

SHEET_YEAR_OVER_YEAR_SQL = " UNION ALL ".join(
    f"SELECT workbook, combined_ord, label, CAST({y} AS INTEGER) AS period, {c} - {p} AS change, "
    f"CASE WHEN {p} <> 0 THEN ({c} - {p}) * 100 / {p} END AS pct_change FROM ({_COMBINED})"
    for y, c, p in zip(_YEARS[1:], _YC[1:], _YC)
)

REPEATED_LABEL_REPORT_SQL = """
SELECT workbook, sheet, label, COUNT(*) AS occurrences, MIN(row_ord) AS first_row_ord,
       MAX(row_ord) AS last_row_ord
FROM cost_sheets WHERE label IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""


def _jvm_double_text(x: str) -> str:
    """SQL text of double ``x`` in the JVM layout, from DuckDB's shortest digits.

    Plain between 1e-3 and 1e7 (and for zero); otherwise one digit, a point, the remaining
    digits (at least one) and ``E`` with the exponent.
    """
    t = f"CAST({x} AS VARCHAR)"
    a = f"abs({x})"
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    u = f"ltrim({t}, '-')"
    m = f"split_part({u}, 'e', 1)"
    sci = (f"({sign} || (CASE WHEN contains({m}, '.') THEN {m} ELSE {m} || '.0' END) || 'E' || "
           f"CAST(CAST(split_part({u}, 'e', 2) AS INTEGER) AS VARCHAR))")
    whole, frac = f"split_part({u}, '.', 1)", f"split_part({u}, '.', 2)"
    digits = f"rtrim({whole} || {frac}, '0')"
    big = (f"({sign} || left({digits}, 1) || '.' || (CASE WHEN length({digits}) > 1 THEN "
           f"substr({digits}, 2) ELSE '0' END) || 'E' || CAST(length({whole}) - 1 AS VARCHAR))")
    lead = f"(length({frac}) - length(ltrim({frac}, '0')))"
    sig = f"rtrim(ltrim({frac}, '0'), '0')"
    small = (f"({sign} || left({sig}, 1) || '.' || (CASE WHEN length({sig}) > 1 THEN "
             f"substr({sig}, 2) ELSE '0' END) || 'E-' || CAST({lead} + 1 AS VARCHAR))")
    return (f"(CASE WHEN {x} = 0 OR ({a} >= 0.001 AND {a} < 10000000) THEN {t} "
            f"WHEN contains({t}, 'e') THEN {sci} WHEN {a} >= 10000000 THEN {big} ELSE {small} END)")


TRANSPOSE_COST_SHEET_SQL = f"""
SELECT workbook, CAST(period AS VARCHAR) AS period, label,
       string_agg({_jvm_double_text('value')}, '' ORDER BY combined_ord) AS cell
FROM ({_LONG}) GROUP BY workbook, period, label
"""

_ROUNDED = "CAST(ROUND(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE)"

PACK_SHEET_BY_YEAR_SQL = f"""
SELECT workbook, CAST(period AS INTEGER) AS period,
       string_agg(regexp_replace(label, '[\\[\\]]', '', 'g'), ';' ORDER BY combined_ord) AS labels,
       string_agg(replace({_jvm_double_text(_ROUNDED)}, '.', ','), ';' ORDER BY combined_ord) AS values
FROM ({_LONG}) GROUP BY workbook, period
"""

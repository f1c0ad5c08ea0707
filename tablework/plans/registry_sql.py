"""Reference SQL (DuckDB dialect) stating what each registry job returns."""

_BANDS = ["nonstorico", "20", "30", "40", "50", "60", "70", "oltre_70"]
_BAND_COLS = [f"fascia_anno_immatric_{b}" for b in _BANDS]

REGISTRY_GAP_REPORT_SQL = """
WITH o AS (SELECT tipo_veicolo, provincia, SUM(femmine) + SUM(maschi) AS left_total
           FROM owner_counts WHERE tipo_veicolo = 'MOTOVEICOLO' GROUP BY 1, 2),
     r AS (SELECT tipo_veicolo, provincia, SUM(totale) AS right_total
           FROM registration_counts WHERE tipo_veicolo = 'MOTOVEICOLO' GROUP BY 1, 2)
SELECT CAST(SUM(r.right_total) - SUM(o.left_total) AS BIGINT) AS totale_differenza
FROM o LEFT JOIN r USING (tipo_veicolo, provincia)
"""

REGISTRY_GAP_BY_KEY_SQL = """
WITH o AS (SELECT tipo_veicolo, provincia, data_riferimento,
                  COALESCE(SUM(femmine), 0) + COALESCE(SUM(maschi), 0) AS owners_total
           FROM owner_counts GROUP BY 1, 2, 3),
     r AS (SELECT tipo_veicolo, provincia, data_riferimento, SUM(totale) AS registrations_total
           FROM registration_counts GROUP BY 1, 2, 3)
SELECT tipo_veicolo, provincia, data_riferimento,
       CAST(owners_total AS BIGINT) AS owners_total,
       CAST(registrations_total AS BIGINT) AS registrations_total,
       CAST(registrations_total - owners_total AS BIGINT) AS difference
FROM o FULL OUTER JOIN r USING (tipo_veicolo, provincia, data_riferimento)
"""

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in _BAND_COLS)
_SUM = " + ".join(f"CAST({c} AS BIGINT)" for c in _BAND_COLS)

REGISTRY_BAND_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {_ANY_NULL} THEN NULL ELSE {_SUM} END AS band_sum,
         CASE WHEN {_ANY_NULL} THEN 'null_band'
              WHEN {_SUM} <> totale THEN 'total_mismatch' END AS reason
  FROM registration_counts
) WHERE reason IS NOT NULL
"""

REGISTRY_BAND_SHARES_SQL = (
    "SELECT tipo_veicolo, provincia, data_riferimento, band, CAST(registrations AS BIGINT) AS "
    "registrations, CASE WHEN tot <> 0 THEN CAST(registrations AS DOUBLE) / tot END AS share "
    "FROM (SELECT *, SUM(registrations) OVER (PARTITION BY tipo_veicolo, provincia, "
    "data_riferimento) AS tot FROM ("
    + " UNION ALL ".join(
        f"SELECT tipo_veicolo, provincia, data_riferimento, '{b}' AS band, "
        f"COALESCE(SUM({c}), 0) AS registrations FROM registration_counts GROUP BY 1, 2, 3"
        for b, c in zip(_BANDS, _BAND_COLS)
    )
    + "))"
)

REGISTRY_YEARLY_CHANGE_SQL = """
SELECT tipo_veicolo, provincia, data_riferimento, CAST(total AS BIGINT) AS total,
       CAST(previous_total AS BIGINT) AS previous_total,
       CAST(total - previous_total AS BIGINT) AS change,
       CASE WHEN previous_total <> 0 THEN (total - previous_total) * 100 / previous_total END
         AS pct_change
FROM (
  SELECT *, LAG(total) OVER (PARTITION BY tipo_veicolo, provincia ORDER BY data_riferimento)
            AS previous_total
  FROM (SELECT tipo_veicolo, provincia, data_riferimento, SUM(totale) AS total
        FROM registration_counts GROUP BY 1, 2, 3)
)
"""

REGISTRY_OWNER_SEX_SHARE_SQL = """
SELECT tipo_veicolo, provincia, data_riferimento, CAST(f AS BIGINT) AS femmine, CAST(m AS BIGINT) AS maschi,
       CASE WHEN f + m <> 0 THEN CAST(f AS DOUBLE) / (f + m) END AS female_share
FROM (SELECT tipo_veicolo, provincia, data_riferimento, COALESCE(SUM(femmine), 0) AS f,
             COALESCE(SUM(maschi), 0) AS m FROM owner_counts GROUP BY 1, 2, 3)
"""

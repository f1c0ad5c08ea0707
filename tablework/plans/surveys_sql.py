"""Reference SQL (DuckDB dialect) stating what each survey job returns."""

_ROWS = """
SELECT *, CAST(response_id AS BIGINT) AS rid,
       TRY_STRPTIME(substr(string_split(file_name, '_')[4], 1, 8), '%Y%m%d')::DATE AS export_date
FROM survey_exports
"""

_CATALOG = f"""
SELECT *, ROW_NUMBER() OVER w AS k, LAG(m) OVER w AS prev_m,
       FIRST_VALUE(export_date) OVER w AS first_date, COUNT(*) OVER (PARTITION BY survey) AS n
FROM (SELECT survey, file_name, export_date, MAX(rid) AS m FROM ({_ROWS})
      GROUP BY 1, 2, 3 HAVING export_date IS NOT NULL AND MAX(rid) IS NOT NULL)
WINDOW w AS (PARTITION BY survey ORDER BY export_date, file_name)
"""

_CATALOG_ANY = f"""
SELECT survey, file_name FROM (
  SELECT DISTINCT survey, file_name, export_date,
         ROW_NUMBER() OVER (PARTITION BY survey ORDER BY export_date DESC, file_name DESC) AS r
  FROM (SELECT DISTINCT survey, file_name, export_date FROM ({_ROWS}) WHERE export_date IS NOT NULL)
) WHERE r = 1
"""

DATE_SURVEY_RESPONSES_SQL = f"""
WITH c AS ({_CATALOG}), r AS ({_ROWS})
SELECT r.survey, r.rid AS response_id,
       COALESCE((SELECT c2.export_date FROM c c2 WHERE c2.survey = r.survey AND c2.k >= 2
                   AND r.rid BETWEEN c2.prev_m + 1 AND c2.m ORDER BY c2.k DESC LIMIT 1),
                c.first_date) AS data_invio,
       list_transform(r.answers, lambda a: a.answer) AS answers
FROM r JOIN c ON c.survey = r.survey AND c.file_name = r.file_name AND c.k = c.n
"""

SURVEY_RESPONSES_PER_DATE_SQL = f"""
SELECT survey, data_invio, COUNT(*) AS responses FROM ({DATE_SURVEY_RESPONSES_SQL}) GROUP BY 1, 2
"""

SURVEY_FIRST_SEEN_DATING_SQL = f"""
WITH r AS ({_ROWS}), last AS ({_CATALOG_ANY})
SELECT survey, rid AS response_id, export_date AS first_seen, file_name AS first_file FROM (
  SELECT r.survey, r.rid, r.export_date, r.file_name,
         ROW_NUMBER() OVER (PARTITION BY r.survey, r.rid ORDER BY r.export_date, r.file_name) AS q
  FROM r WHERE r.export_date IS NOT NULL AND r.rid IS NOT NULL
) x WHERE q = 1 AND EXISTS (SELECT 1 FROM r r2 JOIN last ON last.survey = r2.survey
                            AND last.file_name = r2.file_name
                            WHERE r2.survey = x.survey AND r2.rid = x.rid)
"""

SURVEY_DROPPED_RESPONSES_SQL = f"""
WITH r AS ({_ROWS}), last AS ({_CATALOG_ANY})
SELECT survey, rid AS response_id, export_date AS last_seen, file_name AS last_file FROM (
  SELECT r.survey, r.rid, r.export_date, r.file_name,
         ROW_NUMBER() OVER (PARTITION BY r.survey, r.rid ORDER BY r.export_date DESC, r.file_name DESC) AS q
  FROM r WHERE r.export_date IS NOT NULL AND r.rid IS NOT NULL
) x WHERE q = 1 AND NOT EXISTS (SELECT 1 FROM r r2 JOIN last ON last.survey = r2.survey
                                AND last.file_name = r2.file_name
                                WHERE r2.survey = x.survey AND r2.rid = x.rid)
"""

SURVEY_ANSWER_DISTRIBUTION_SQL = f"""
WITH c AS ({_CATALOG}), r AS ({_ROWS}),
latest AS (SELECT r.* FROM r JOIN c ON c.survey = r.survey AND c.file_name = r.file_name AND c.k = c.n),
sizes AS (SELECT survey, COUNT(*) AS n FROM latest GROUP BY 1),
cells AS (SELECT survey, UNNEST(answers, recursive := true) FROM latest)
SELECT cells.survey, question, answer, COUNT(*) AS responses, COUNT(*) / MAX(sizes.n) AS share
FROM cells JOIN sizes USING (survey) GROUP BY 1, 2, 3
"""

SURVEY_EXPORT_VALIDATION_SQL = f"""
WITH r AS ({_ROWS})
SELECT survey, file_name, export_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rid IS NULL) AS null_ids,
       (SELECT COUNT(*) FROM (SELECT rid FROM r r2 WHERE r2.survey = r.survey
          AND r2.file_name = r.file_name AND rid IS NOT NULL GROUP BY rid HAVING COUNT(*) > 1))
         AS duplicate_ids,
       MAX(rid) AS max_id, export_date IS NOT NULL AND MAX(rid) IS NOT NULL AS valid
FROM r GROUP BY survey, file_name, export_date
"""

SURVEY_LATEST_MERGE_SQL = f"""
WITH r AS (SELECT * FROM ({_ROWS}) WHERE export_date IS NOT NULL),
v AS (SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY survey, file_name, rid) AS c FROM r)
      WHERE rid IS NOT NULL AND c = 1)
SELECT survey, rid AS response_id,
       arg_max_null(data_invio, (export_date, file_name)) AS data_invio,
       arg_max_null(list_transform(answers, lambda a: a.answer), (export_date, file_name)) AS answers,
       MIN(export_date) AS first_export, MAX(export_date) AS last_export
FROM v GROUP BY survey, rid
"""

SURVEY_WORKBOOK_EXPORT_SQL = f"""
SELECT survey, COUNT(*) AS rows, MIN(data_invio) AS first_date, MAX(data_invio) AS last_date
FROM ({DATE_SURVEY_RESPONSES_SQL}) GROUP BY survey
"""

SURVEY_EXPORT_GROWTH_SQL = f"""
WITH r AS (SELECT * FROM ({_ROWS}) WHERE export_date IS NOT NULL),
c AS (SELECT survey, file_name, export_date,
             ROW_NUMBER() OVER (PARTITION BY survey ORDER BY export_date, file_name) AS k
      FROM (SELECT DISTINCT survey, file_name, export_date FROM r)),
d AS (SELECT r.*, c.k FROM r JOIN c USING (survey, file_name, export_date)),
f AS (SELECT survey, MIN(k) AS k FROM d WHERE rid IS NOT NULL GROUP BY survey, rid)
SELECT s.survey, s.file_name, s.export_date, s.k, s.rows, s.ids,
       COALESCE((SELECT COUNT(*) FROM f WHERE f.survey = s.survey AND f.k = s.k), 0) AS new_ids
FROM (SELECT survey, file_name, export_date, k, COUNT(*) AS rows, COUNT(DISTINCT rid) AS ids
      FROM d GROUP BY 1, 2, 3, 4) s
"""

SURVEY_QUESTION_COMPLETION_SQL = f"""
WITH c AS ({_CATALOG}), r AS ({_ROWS}),
latest AS (SELECT r.* FROM r JOIN c ON c.survey = r.survey AND c.file_name = r.file_name AND c.k = c.n),
cells AS (SELECT survey, UNNEST(generate_series(1, len(answers))) AS pos, answers FROM latest)
SELECT survey, CAST(pos AS INTEGER) AS question_position, answers[pos].question AS question,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE answers[pos].answer IS NOT NULL AND trim(answers[pos].answer) <> '') AS answered,
       COUNT(*) FILTER (WHERE answers[pos].answer IS NOT NULL AND trim(answers[pos].answer) <> '') / COUNT(*) AS completion
FROM cells GROUP BY 1, 2, 3
"""

"""Reference SQL (DuckDB dialect) stating what each city job returns."""

_ENRICHED = """
SELECT COALESCE(b.name, 'Error') AS city, COALESCE(b.country, 'Error') AS country,
       COALESCE(l.city_ascii, 'Error') AS city_ascii, COALESCE(l.lat, -1.0) AS lat,
       COALESCE(l.lng, -1.0) AS lng, COALESCE(l.capital, 'Error') AS capital
FROM (SELECT DISTINCT name, country FROM cities) b
LEFT JOIN (SELECT DISTINCT city_ascii, country, lat, lng, capital FROM world_cities
           WHERE capital = 'primary') l
  ON b.name = l.city_ascii AND b.country = l.country
"""

CITY_ENRICHMENT_SQL = _ENRICHED

CITY_MISS_RATE_REPORT_SQL = f"""
SELECT country, cnt_error_city, cnt_error_city * 100 / n AS prc_error_city
FROM (SELECT country, COUNT(*) FILTER (WHERE lat = -1.0 AND lng = -1.0) AS cnt_error_city,
             COUNT(*) AS n
      FROM ({_ENRICHED}) GROUP BY country)
WHERE cnt_error_city > 0
"""

CITY_LOOKUP_CONFLICTS_SQL = """
SELECT city_ascii, country, COUNT(*) AS n_rows, COUNT(DISTINCT (lat, lng)) AS n_locations,
       list_sort(list_distinct(list(city_id))) AS city_ids
FROM world_cities GROUP BY city_ascii, country
HAVING COUNT(DISTINCT (lat, lng)) > 1
"""

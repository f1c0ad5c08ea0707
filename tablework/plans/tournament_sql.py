"""Reference SQL (DuckDB dialect) stating what each tournament job returns."""

COUNTRIES_WITH_GAPS_SQL = """
SELECT DISTINCT c.country
FROM countries c
LEFT JOIN players p ON p.country = c.country
LEFT JOIN lineups l ON l.player_id = p.player_id
LEFT JOIN matches m ON m.match_id = l.match_id
WHERE m.world_cup IS NULL
"""

MISSING_TOURNAMENT_YEARS_SQL = """
SELECT CAST(y AS INTEGER) AS missing_year
FROM (SELECT MIN(year) AS lo, MAX(year) AS hi FROM matches) b, range(b.lo, b.hi + 1, 4) r(y)
WHERE b.lo IS NOT NULL AND y NOT IN (SELECT year FROM matches WHERE year IS NOT NULL)
"""

OWN_GOALS_PER_EDITION_SQL = """
SELECT m.year, m.host, COUNT(*) AS num_tot_autogoal
FROM match_events e JOIN matches m ON m.match_id = e.match_id
WHERE e.event_type = 'owngoal' GROUP BY m.year, m.host
"""

GOALS_CONCEDED_BY_KEEPER_SQL = """
SELECT player_id, player_name, dob, country, continent,
       CAST(SUM(CASE WHEN country = home THEN a_score ELSE h_score END) AS BIGINT) AS numero_gol_subiti
FROM (
  SELECT DISTINCT p.player_id, p.player_name, p.dob, p.country, c.continent, m.home, m.away,
         m.h_score, m.a_score
  FROM players p JOIN countries c ON c.country = p.country
  JOIN lineups l ON l.player_id = p.player_id
  JOIN matches m ON m.match_id = l.match_id
  WHERE p.position = 'GK' AND p.player_id IS NOT NULL AND p.player_name IS NOT NULL
    AND p.dob IS NOT NULL AND p.country IS NOT NULL AND c.continent IS NOT NULL
    AND m.home IS NOT NULL AND m.away IS NOT NULL AND m.h_score IS NOT NULL AND m.a_score IS NOT NULL
) GROUP BY 1, 2, 3, 4, 5
"""

FINAL_SCORERS_SQL = """
SELECT country, player_id, player_name, 'sub' AS lineups_type, match_id, phase,
       CAST(year - born AS INTEGER) AS eta_gol, CAST(2022 - born AS INTEGER) AS eta_attuale, esito
FROM (
  SELECT *, TRY_CAST(string_split(dob, '/')[3] AS INTEGER) AS born,
         CASE WHEN (country = home AND h_score > a_score) OR (country = away AND h_score < a_score)
              THEN 'Vittoria' WHEN h_score = a_score THEN 'Righori' ELSE 'Sconfitta' END AS esito
  FROM (
    SELECT DISTINCT p.player_id, p.player_name, p.dob, p.country, m.match_id, m.phase, m.year,
           m.home, m.away, m.h_score, m.a_score
    FROM players p JOIN match_events e ON e.player_id = p.player_id AND e.event_type = 'goal'
    JOIN matches m ON m.match_id = e.match_id AND m.phase = 'Final'
    WHERE EXISTS (SELECT 1 FROM lineups l WHERE l.match_id = m.match_id AND l.team = 'home'
                  AND l.lineups_type = 'sub')
      AND p.dob IS NOT NULL AND p.player_name IS NOT NULL AND p.country IS NOT NULL
      AND m.home IS NOT NULL AND m.away IS NOT NULL AND m.h_score IS NOT NULL
      AND m.a_score IS NOT NULL AND m.year IS NOT NULL
  )
) WHERE esito <> 'Sconfitta'
"""

SCORER_KEEPER_PAIRS_SQL = """
WITH s AS (
  SELECT DISTINCT p.player_id, p.player_name, p.position, l.lineups_type, e.event_type AS goal_type,
         l.team, l.match_id
  FROM players p JOIN lineups l ON l.player_id = p.player_id
  JOIN match_events e ON e.player_id = l.player_id AND e.match_id = l.match_id
  WHERE p.player_name IS NOT NULL AND p.position IS NOT NULL
),
k AS (
  SELECT DISTINCT p.player_id AS GK_id, p.player_name AS GK_name, p.position AS GK,
         l.team AS teams, l.match_id AS id_match
  FROM players p JOIN lineups l ON l.player_id = p.player_id
  WHERE p.position = 'GK' AND l.lineups_type = 'starting' AND p.player_name IS NOT NULL
)
SELECT DISTINCT s.*, k.* FROM s JOIN k ON s.match_id = k.id_match
WHERE (s.goal_type IN ('goal', 'penalty') AND k.teams <> s.team)
   OR (s.goal_type = 'owngoal' AND k.teams = s.team)
"""

_SIDES = """
SELECT match_id, world_cup, year, home AS country, h_score AS gf, a_score AS ga FROM matches
UNION ALL
SELECT match_id, world_cup, year, away AS country, a_score AS gf, h_score AS ga FROM matches
"""

TEAM_STANDINGS_SQL = f"""
SELECT world_cup, year, country, COUNT(*) AS played, COUNT(*) FILTER (WHERE gf > ga) AS wins,
       COUNT(*) FILTER (WHERE gf = ga) AS draws, COUNT(*) FILTER (WHERE gf < ga) AS losses,
       CAST(SUM(gf) AS BIGINT) AS goals_for, CAST(SUM(ga) AS BIGINT) AS goals_against
FROM ({_SIDES}) WHERE world_cup IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_SCORERS_PER_EDITION_SQL = """
SELECT world_cup, year, player_id, player_name, goals, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, DENSE_RANK() OVER (PARTITION BY world_cup, year ORDER BY goals DESC) AS rnk FROM (
    SELECT m.world_cup, m.year, p.player_id, p.player_name, COUNT(*) AS goals
    FROM match_events e JOIN matches m ON m.match_id = e.match_id
    JOIN players p ON p.player_id = e.player_id
    WHERE e.event_type IN ('goal', 'penalty') AND m.world_cup IS NOT NULL
    GROUP BY 1, 2, 3, 4)
) WHERE rnk <= 3
"""

PLAYER_APPEARANCES_SQL = """
SELECT l.player_id, COUNT(DISTINCT l.match_id) AS matches,
       COUNT(DISTINCT CASE WHEN l.lineups_type = 'starting' THEN l.match_id END) AS starts,
       COUNT(DISTINCT CASE WHEN l.lineups_type = 'sub' THEN l.match_id END) AS subs,
       MIN(m.year) AS first_year, MAX(m.year) AS last_year
FROM lineups l LEFT JOIN matches m ON m.match_id = l.match_id GROUP BY l.player_id
"""

HEAD_TO_HEAD_RECORDS_SQL = """
SELECT team_a, team_b, COUNT(*) AS played, COUNT(*) FILTER (WHERE ga > gb) AS team_a_wins,
       COUNT(*) FILTER (WHERE ga < gb) AS team_b_wins, COUNT(*) FILTER (WHERE ga = gb) AS draws,
       CAST(SUM(ga) AS BIGINT) AS team_a_goals, CAST(SUM(gb) AS BIGINT) AS team_b_goals
FROM (
  SELECT CASE WHEN home <= away THEN home ELSE away END AS team_a,
         CASE WHEN home <= away THEN away ELSE home END AS team_b,
         CASE WHEN home <= away THEN h_score ELSE a_score END AS ga,
         CASE WHEN home <= away THEN a_score ELSE h_score END AS gb
  FROM matches WHERE h_score IS NOT NULL AND a_score IS NOT NULL
) GROUP BY 1, 2
"""

HOST_PERFORMANCE_SQL = """
SELECT e.world_cup, e.year, e.host, COUNT(m.match_id) AS host_played,
  COUNT(*) FILTER (WHERE (m.home = e.host AND m.h_score > m.a_score)
                      OR (m.home <> e.host AND m.a_score > m.h_score)) AS host_wins,
  COUNT(*) FILTER (WHERE m.h_score = m.a_score) AS host_draws,
  COUNT(*) FILTER (WHERE (m.home = e.host AND m.h_score < m.a_score)
                      OR (m.home <> e.host AND m.a_score < m.h_score)) AS host_losses
FROM (SELECT DISTINCT world_cup, year, host FROM matches WHERE world_cup IS NOT NULL) e
LEFT JOIN matches m ON m.world_cup = e.world_cup AND m.year = e.year
  AND (m.home = e.host OR m.away = e.host) AND m.h_score IS NOT NULL AND m.a_score IS NOT NULL
GROUP BY 1, 2, 3
"""

CONTINENT_GOALS_BY_YEAR_SQL = """
SELECT s.year, c.continent, CAST(SUM(s.score) AS BIGINT) AS goals,
       COUNT(DISTINCT s.match_id) AS matches
FROM (SELECT match_id, year, home AS country, h_score AS score FROM matches
      UNION ALL SELECT match_id, year, away, a_score FROM matches) s
JOIN (SELECT DISTINCT country, continent FROM countries WHERE continent IS NOT NULL) c
  ON c.country = s.country
WHERE s.score IS NOT NULL GROUP BY 1, 2
"""

KEEPER_CLEAN_SHEETS_SQL = """
SELECT p.player_id, p.player_name, COUNT(*) AS starts,
       COUNT(*) FILTER (WHERE clean) AS clean_sheets
FROM (
  SELECT l.player_id, l.match_id,
         bool_or(CASE WHEN l.team = 'home' THEN m.a_score WHEN l.team = 'away' THEN m.h_score END = 0)
           AS clean
  FROM lineups l JOIN matches m ON m.match_id = l.match_id
  WHERE l.lineups_type = 'starting' GROUP BY 1, 2
) s JOIN players p ON p.player_id = s.player_id AND p.position = 'GK'
GROUP BY 1, 2
"""

PLAYER_AGE_AT_MATCH_SQL = """
SELECT player_id, match_id, year, birth_year, CAST(year - birth_year AS INTEGER) AS age FROM (
  SELECT DISTINCT l.player_id, l.match_id, m.year,
         CASE WHEN len(string_split(p.dob, '/')) = 3
               AND regexp_full_match(string_split(p.dob, '/')[3], '[0-9]{4}')
              THEN CAST(string_split(p.dob, '/')[3] AS INTEGER) END AS birth_year
  FROM lineups l JOIN matches m ON m.match_id = l.match_id
  JOIN players p ON p.player_id = l.player_id
)
"""

TOURNAMENT_INTEGRITY_CHECK_SQL = """
SELECT source_table, match_id, player_id, reason, COUNT(*) AS n_rows FROM (
  SELECT 'lineups' AS source_table, match_id, player_id, 'unknown_match' AS reason FROM lineups
   WHERE match_id NOT IN (SELECT match_id FROM matches)
  UNION ALL
  SELECT 'lineups', match_id, player_id, 'unknown_player' FROM lineups
   WHERE player_id NOT IN (SELECT player_id FROM players)
  UNION ALL
  SELECT 'match_events', match_id, player_id, 'unknown_match' FROM match_events
   WHERE match_id NOT IN (SELECT match_id FROM matches)
  UNION ALL
  SELECT 'match_events', match_id, player_id, 'unknown_player' FROM match_events
   WHERE player_id NOT IN (SELECT player_id FROM players)
  UNION ALL
  SELECT 'match_events', e.match_id, e.player_id, 'no_lineup' FROM match_events e
   WHERE NOT EXISTS (SELECT 1 FROM lineups l WHERE l.match_id = e.match_id
                     AND l.player_id = e.player_id)
) GROUP BY 1, 2, 3, 4
"""

TOURNAMENT_REPORTS_SQL = f"""
SELECT 1 AS report, 'countries_with_gaps' AS report_name, COUNT(*) AS row_count FROM ({COUNTRIES_WITH_GAPS_SQL})
UNION ALL SELECT 2, 'missing_tournament_years', COUNT(*) FROM ({MISSING_TOURNAMENT_YEARS_SQL})
UNION ALL SELECT 3, 'own_goals_per_edition', COUNT(*) FROM ({OWN_GOALS_PER_EDITION_SQL})
UNION ALL SELECT 4, 'goals_conceded_by_keeper', COUNT(*) FROM ({GOALS_CONCEDED_BY_KEEPER_SQL})
UNION ALL SELECT 5, 'final_scorers', COUNT(*) FROM ({FINAL_SCORERS_SQL})
UNION ALL SELECT 6, 'scorer_keeper_pairs', COUNT(*) FROM ({SCORER_KEEPER_PAIRS_SQL})
"""

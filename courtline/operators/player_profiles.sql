-- Per tour player id: names used, first and last season, matches played.
WITH t AS (SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season, winner_id, winner_name, loser_id, loser_name FROM tour_matches), s AS (
  SELECT tour, season, winner_id AS player_id, winner_name AS name, 1 AS counts FROM t
  UNION ALL SELECT tour, season, loser_id, loser_name, CASE WHEN winner_id = loser_id THEN 0 ELSE 1 END FROM t
)
SELECT tour, player_id, list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names,
  min(season) AS first_season, max(season) AS last_season, sum(counts)::BIGINT AS matches
FROM s WHERE player_id IS NOT NULL GROUP BY ALL

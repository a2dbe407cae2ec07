-- One row per tour player: names, seasons, titles, and the ten opponents met most often.
WITH t AS (
  SELECT DISTINCT *, lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season
  FROM tour_matches
), n AS (SELECT *, row_number() OVER () AS id FROM t), s AS (
  SELECT id, tour, season, tourney_id, tourney_name, round, winner_id AS player_id, loser_id AS opponent_id,
    winner_name AS name, winner_rank AS rnk, true AS won FROM n
  UNION ALL SELECT id, tour, season, tourney_id, tourney_name, round, loser_id, winner_id, loser_name, loser_rank, false FROM n
), y AS (
  SELECT tour, player_id, season, count(DISTINCT id)::BIGINT AS matches, count(*) FILTER (WHERE won)::BIGINT AS wins, min(rnk) AS best_rank
  FROM s WHERE player_id IS NOT NULL GROUP BY ALL
), seasons AS (
  SELECT tour, player_id, list({'season': season, 'matches': matches, 'wins': wins, 'best_rank': best_rank} ORDER BY season) AS seasons FROM y GROUP BY ALL
), names AS (
  SELECT tour, player_id, coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names FROM s GROUP BY ALL
), titles AS (
  SELECT tour, player_id, list({'season': season, 'tourney_id': tourney_id, 'tourney_name': tourney_name} ORDER BY season, tourney_id NULLS FIRST, tourney_name NULLS FIRST) AS titles
  FROM (SELECT DISTINCT tour, player_id, season, tourney_id, tourney_name FROM s WHERE won AND round = 'F') GROUP BY ALL
), met AS (
  SELECT tour, player_id, opponent_id, count(*)::BIGINT AS matches, count(*) FILTER (WHERE won)::BIGINT AS wins,
    row_number() OVER (PARTITION BY tour, player_id ORDER BY count(*) DESC, opponent_id) AS place
  FROM s WHERE opponent_id <> player_id GROUP BY tour, player_id, opponent_id
), rivals AS (
  SELECT tour, player_id, list({'opponent_id': opponent_id, 'matches': matches, 'wins': wins} ORDER BY place) AS rivals FROM met WHERE place <= 10 GROUP BY ALL
)
SELECT tour, player_id, names, seasons, coalesce(titles, []) AS titles, coalesce(rivals, []) AS rivals
FROM seasons JOIN names USING (tour, player_id) LEFT JOIN titles USING (tour, player_id) LEFT JOIN rivals USING (tour, player_id)

-- Meetings and wins for every pair of players who met on tour.
SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour, least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b,
  count(*)::BIGINT AS matches,
  (count(*) FILTER (WHERE winner_id < loser_id))::BIGINT AS a_wins,
  (count(*) FILTER (WHERE winner_id > loser_id))::BIGINT AS b_wins
FROM tour_matches
WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL AND winner_id <> loser_id
GROUP BY ALL

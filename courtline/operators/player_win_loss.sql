-- Career wins, losses and win share per tour and player id.
WITH t AS (SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season, winner_id, loser_id FROM tour_matches), s AS (
  SELECT tour, winner_id AS player_id, 1 AS won FROM t UNION ALL SELECT tour, loser_id, 0 FROM t
)
SELECT tour, player_id, sum(won)::BIGINT AS wins, sum(1 - won)::BIGINT AS losses, sum(won)::DOUBLE / count(*) AS win_share
FROM s WHERE player_id IS NOT NULL GROUP BY ALL

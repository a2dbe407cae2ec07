-- Tiebreak sets played and won per tour and player id, from the sets of tour scores.
WITH s AS (
  SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    winner_id, loser_id, unnest(string_split(score, ' ')) AS piece
  FROM tour_matches WHERE score IS NOT NULL
), t AS (
  SELECT tour, winner_id, loser_id,
    regexp_extract(piece, '^([0-9]+)-([0-9]+)\(([0-9]+)\)$', 1)::BIGINT > regexp_extract(piece, '^([0-9]+)-([0-9]+)\(([0-9]+)\)$', 2)::BIGINT AS winner_took
  FROM s WHERE regexp_matches(piece, '^[0-9]+-[0-9]+\([0-9]+\)$')
), sides AS (
  SELECT tour, winner_id AS player_id, CASE WHEN winner_took THEN 1 ELSE 0 END AS won FROM t
  UNION ALL
  SELECT tour, loser_id, CASE WHEN winner_took THEN 0 ELSE 1 END FROM t
)
SELECT tour, player_id, count(*)::BIGINT AS tiebreaks_played, sum(won)::BIGINT AS tiebreaks_won,
  sum(won)::DOUBLE / count(*) AS tiebreak_win_share
FROM sides WHERE player_id IS NOT NULL GROUP BY ALL

-- Latest and best printed ranking of each player within each tour season.
WITH t AS (
  SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season, winner_id, winner_rank, loser_id, loser_rank,
    CASE WHEN regexp_matches(replace(tourney_date, '-', ''), '^[0-9]{8}$')
         THEN try_strptime(replace(tourney_date, '-', ''), '%Y%m%d')::DATE END AS d
  FROM tour_matches
), s AS (
  SELECT tour, season, winner_id AS player_id, winner_rank AS rank, d FROM t
  UNION ALL SELECT tour, season, loser_id, loser_rank, d FROM t
), p AS (SELECT * FROM s WHERE player_id IS NOT NULL AND rank IS NOT NULL AND d IS NOT NULL)
SELECT tour, season, player_id, max(d) AS latest_date,
  (SELECT min(q.rank) FROM p q WHERE q.tour IS NOT DISTINCT FROM p.tour AND q.season IS NOT DISTINCT FROM p.season
     AND q.player_id = p.player_id AND q.d = max(p.d)) AS rank_at_latest,
  min(rank) AS best_rank, count(*)::BIGINT AS ranked_matches
FROM p GROUP BY tour, season, player_id

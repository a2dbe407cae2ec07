-- Share of matches won by the worse-ranked player, by tour, level and round.
SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour, tourney_level, round, count(*)::BIGINT AS matches,
  (count(*) FILTER (WHERE winner_rank > loser_rank))::BIGINT AS upsets,
  (count(*) FILTER (WHERE winner_rank > loser_rank))::DOUBLE / count(*) AS upset_share
FROM tour_matches
WHERE winner_rank IS NOT NULL AND loser_rank IS NOT NULL AND winner_rank <> loser_rank
GROUP BY ALL

-- Name keys shared by two or more player tuples within one slam event.
WITH r AS (
  SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season,
    CASE lower(tourney_name) WHEN 'australian open' THEN 'ausopen' WHEN 'roland garros' THEN 'frenchopen'
      WHEN 'wimbledon' THEN 'wimbledon' WHEN 'us open' THEN 'usopen' END AS slam, *
  FROM tour_matches
  WHERE lower(tourney_name) IN ('australian open', 'roland garros', 'wimbledon', 'us open')
), t AS (
  SELECT tour, season, slam, winner_name AS name, winner_age AS age, winner_rank AS rank, winner_rank_points AS rank_points FROM r
  UNION
  SELECT tour, season, slam, loser_name, loser_age, loser_rank, loser_rank_points FROM r
), k AS (
  SELECT *, regexp_replace(name, '^([^ ])[^ ]*', '\1') AS join_name FROM t
)
SELECT tour, season, slam, join_name, count(*)::BIGINT AS tuples,
  list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))) AS names
FROM k WHERE join_name IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2

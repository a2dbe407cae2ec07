-- Winner and loser details from the tour rows of each Grand Slam.
SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
  regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season,
  CASE lower(tourney_name) WHEN 'australian open' THEN 'ausopen' WHEN 'roland garros' THEN 'frenchopen'
    WHEN 'wimbledon' THEN 'wimbledon' WHEN 'us open' THEN 'usopen' END AS slam,
  tourney_name, winner_name, winner_age, winner_rank, winner_rank_points,
  loser_name, loser_age, loser_rank, loser_rank_points
FROM tour_matches
WHERE lower(tourney_name) IN ('australian open', 'roland garros', 'wimbledon', 'us open')

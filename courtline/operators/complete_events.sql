-- Events with a match list, a point log for their season and slam, and tour rank rows.
WITH d AS (
  SELECT CASE WHEN starts_with(split_part(match_id, '-', 3), 'MS') OR starts_with(split_part(match_id, '-', 3), '1') THEN 'atp'
              WHEN starts_with(split_part(match_id, '-', 3), 'WS') OR starts_with(split_part(match_id, '-', 3), '2') THEN 'wta' END AS tour,
         year::INTEGER AS season, slam
  FROM slam_matches
), m AS (
  SELECT tour, season, slam, count(*) AS match_rows FROM d WHERE tour IS NOT NULL GROUP BY ALL
), p AS (
  SELECT split_part(source_file, '-', 1)::INTEGER AS season, split_part(source_file, '-', 2) AS slam, count(*) AS point_rows
  FROM slam_points GROUP BY ALL
), r AS (
  SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season,
    CASE lower(tourney_name) WHEN 'australian open' THEN 'ausopen' WHEN 'roland garros' THEN 'frenchopen'
      WHEN 'wimbledon' THEN 'wimbledon' WHEN 'us open' THEN 'usopen' END AS slam, count(*) AS rank_rows
  FROM tour_matches
  WHERE lower(tourney_name) IN ('australian open', 'roland garros', 'wimbledon', 'us open')
  GROUP BY ALL
)
SELECT m.tour, m.season, m.slam, match_rows::BIGINT AS match_rows, point_rows::BIGINT AS point_rows, rank_rows::BIGINT AS rank_rows
FROM m JOIN p USING (season, slam) JOIN r ON r.tour = m.tour AND r.season = m.season AND r.slam = m.slam

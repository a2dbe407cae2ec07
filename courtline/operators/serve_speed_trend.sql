-- Each player's mean first-serve speed by season, beside the mean of the events that they served in.
WITH m AS (
  SELECT DISTINCT ON (match_id) match_id, year::INTEGER AS season, slam, player1, player2,
    CASE WHEN regexp_matches(split_part(match_id, '-', 3), '^(MS|1)') THEN 'atp' ELSE 'wta' END AS tour
  FROM slam_matches WHERE regexp_matches(split_part(match_id, '-', 3), '^(MS|WS|1|2)')
), p AS (
  SELECT match_id, PointServer, coalesce(Speed_MPH, trunc(Speed_KMH::DOUBLE / 1.60934::DOUBLE)::BIGINT) AS mph
  FROM (SELECT DISTINCT * FROM slam_points)
  WHERE PointServer IN (1, 2) AND coalesce(ServeIndicator, ServeNumber) = 1
), s AS (
  SELECT tour, season, slam, mph, CASE PointServer WHEN 1 THEN player1 ELSE player2 END AS name,
    avg(mph) OVER (PARTITION BY tour, season, slam) AS event_mean
  FROM p JOIN m USING (match_id) WHERE mph > 0
)
SELECT tour, regexp_replace(regexp_replace(trim(name), ' +', ' ', 'g'), '^([^ ])[^ ]*', '\1') AS player_key, season,
  count(*)::BIGINT AS first_serves, avg(mph) AS avg_mph, avg(event_mean) AS event_mph
FROM s WHERE name IS NOT NULL GROUP BY ALL

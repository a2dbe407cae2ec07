-- Longest run of consecutive points won by each player, in point order.
WITH d AS (
  SELECT DISTINCT * FROM slam_points
), p AS (
  SELECT match_id, PointNumber::BIGINT AS pn, PointWinner FROM d
  WHERE PointWinner IN (1, 2) AND regexp_matches(PointNumber, '^[0-9]+$') AND PointNumber::BIGINT > 0
), i AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY pn) - row_number() OVER (PARTITION BY match_id, PointWinner ORDER BY pn) AS isl FROM p
), r AS (
  SELECT match_id, PointWinner, isl, count(*) AS len FROM i GROUP BY ALL
), s AS (
  SELECT match_id, count(*) AS points, count(DISTINCT pn) AS dpn FROM p GROUP BY match_id
), l AS (
  SELECT match_id, coalesce(max(len) FILTER (WHERE PointWinner = 1), 0) AS r1, coalesce(max(len) FILTER (WHERE PointWinner = 2), 0) AS r2
  FROM r GROUP BY match_id
)
SELECT s.match_id, s.points::BIGINT AS points,
  CASE WHEN points = dpn THEN r1 END::INTEGER AS p1_longest_run, CASE WHEN points = dpn THEN r2 END::INTEGER AS p2_longest_run
FROM s JOIN l USING (match_id)

-- Per match after removing exact copies: points played and each player's share.
WITH d AS (SELECT DISTINCT * FROM slam_points)
SELECT match_id, (count(*) FILTER (WHERE PointWinner IN (1, 2)))::BIGINT AS points_played,
  (count(*) FILTER (WHERE PointWinner = 1))::BIGINT AS p1_points, (count(*) FILTER (WHERE PointWinner = 2))::BIGINT AS p2_points,
  (count(*) FILTER (WHERE PointWinner = 1))::DOUBLE / nullif(count(*) FILTER (WHERE PointWinner IN (1, 2)), 0) AS p1_share
FROM d GROUP BY match_id

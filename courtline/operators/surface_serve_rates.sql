-- Share of first- and second-serve points won by the server, per surface.
WITH p AS (SELECT CASE split_part(source_file, '-', 2) WHEN 'frenchopen' THEN 'clay' WHEN 'wimbledon' THEN 'grass' ELSE 'hard' END AS surface, coalesce(ServeIndicator, ServeNumber) AS serve, PointServer, PointWinner FROM slam_points
           WHERE PointServer IN (1, 2) AND PointWinner IN (1, 2) AND coalesce(ServeIndicator, ServeNumber) IN (1, 2))
SELECT surface, (count(*) FILTER (WHERE serve = 1))::BIGINT AS first_points,
  (count(*) FILTER (WHERE serve = 1 AND PointWinner = PointServer))::DOUBLE / nullif(count(*) FILTER (WHERE serve = 1), 0) AS first_won_share,
  (count(*) FILTER (WHERE serve = 2))::BIGINT AS second_points,
  (count(*) FILTER (WHERE serve = 2 AND PointWinner = PointServer))::DOUBLE / nullif(count(*) FILTER (WHERE serve = 2), 0) AS second_won_share
FROM p GROUP BY surface

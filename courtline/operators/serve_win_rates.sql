-- Per match: share of first- and second-serve points each player won on serve.
WITH p AS (
  SELECT match_id, PointServer AS srv, PointWinner AS win, coalesce(ServeIndicator, ServeNumber) AS serve
  FROM slam_points
)
SELECT match_id,
  (count(*) FILTER (WHERE srv = 1 AND serve = 1 AND win = 1))::DOUBLE / nullif(count(*) FILTER (WHERE srv = 1 AND serve = 1), 0) AS p1_first_won,
  (count(*) FILTER (WHERE srv = 1 AND serve = 2 AND win = 1))::DOUBLE / nullif(count(*) FILTER (WHERE srv = 1 AND serve = 2), 0) AS p1_secnd_won,
  (count(*) FILTER (WHERE srv = 2 AND serve = 1 AND win = 2))::DOUBLE / nullif(count(*) FILTER (WHERE srv = 2 AND serve = 1), 0) AS p2_first_won,
  (count(*) FILTER (WHERE srv = 2 AND serve = 2 AND win = 2))::DOUBLE / nullif(count(*) FILTER (WHERE srv = 2 AND serve = 2), 0) AS p2_secnd_won
FROM p
GROUP BY match_id
ORDER BY match_id

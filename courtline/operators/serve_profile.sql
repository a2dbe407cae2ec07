-- Per match and player: serve points, first-serve share, aces and double faults.
WITH p AS (SELECT *, coalesce(ServeIndicator, ServeNumber) AS serve FROM slam_points)
SELECT match_id,
  (count(*) FILTER (WHERE PointServer = 1 AND serve IN (1, 2)))::BIGINT AS p1_serve_points,
  (count(*) FILTER (WHERE PointServer = 1 AND serve = 1))::DOUBLE / nullif(count(*) FILTER (WHERE PointServer = 1 AND serve IN (1, 2)), 0) AS p1_first_share,
  coalesce(sum(P1Ace), 0)::BIGINT AS p1_aces, coalesce(sum(P1DoubleFault), 0)::BIGINT AS p1_double_faults,
  (count(*) FILTER (WHERE PointServer = 2 AND serve IN (1, 2)))::BIGINT AS p2_serve_points,
  (count(*) FILTER (WHERE PointServer = 2 AND serve = 1))::DOUBLE / nullif(count(*) FILTER (WHERE PointServer = 2 AND serve IN (1, 2)), 0) AS p2_first_share,
  coalesce(sum(P2Ace), 0)::BIGINT AS p2_aces, coalesce(sum(P2DoubleFault), 0)::BIGINT AS p2_double_faults
FROM p GROUP BY match_id

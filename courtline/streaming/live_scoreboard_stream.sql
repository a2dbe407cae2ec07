-- Per-match scoreboard over the whole point log.
SELECT match_id, count(*)::BIGINT AS rows_seen, max(SetNo) AS current_set,
  max(P1PointsWon) AS p1_points_won, max(P2PointsWon) AS p2_points_won
FROM slam_points GROUP BY match_id

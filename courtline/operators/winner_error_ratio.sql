-- Per match: each player's winners divided by unforced errors (divisor 1 when there are none).
WITH s AS (
  SELECT match_id,
    coalesce(sum(P1Winner), 0)::BIGINT AS w1, coalesce(sum(P1UnfErr), 0)::BIGINT AS e1,
    coalesce(sum(P2Winner), 0)::BIGINT AS w2, coalesce(sum(P2UnfErr), 0)::BIGINT AS e2
  FROM slam_points GROUP BY match_id
)
SELECT match_id,
  w1::DOUBLE / CASE WHEN e1 = 0 THEN 1 ELSE e1 END AS p1_win_err,
  w2::DOUBLE / CASE WHEN e2 = 0 THEN 1 ELSE e2 END AS p2_win_err
FROM s

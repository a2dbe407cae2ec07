-- Per match and player: break points earned, converted, and the conversion rate.
WITH s AS (
  SELECT match_id, coalesce(sum(P1BreakPoint), 0)::BIGINT AS b1, coalesce(sum(P1BreakPointWon), 0)::BIGINT AS w1,
    coalesce(sum(P2BreakPoint), 0)::BIGINT AS b2, coalesce(sum(P2BreakPointWon), 0)::BIGINT AS w2
  FROM slam_points GROUP BY match_id
)
SELECT match_id, b1 AS p1_break_points, w1 AS p1_breaks, w1::DOUBLE / nullif(b1, 0) AS p1_conversion,
  b2 AS p2_break_points, w2 AS p2_breaks, w2::DOUBLE / nullif(b2, 0) AS p2_conversion
FROM s

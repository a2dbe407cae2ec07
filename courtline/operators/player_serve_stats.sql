-- Per tour and player name in the match lists: matches, serve points and share won.
WITH m AS (
  SELECT DISTINCT CASE WHEN regexp_matches(split_part(match_id, '-', 3), '^(MS|1)') THEN 'atp' ELSE 'wta' END AS tour,
    match_id, player1, player2
  FROM slam_matches WHERE regexp_matches(split_part(match_id, '-', 3), '^(MS|WS|1|2)')
), c AS (
  SELECT match_id, count(*) FILTER (WHERE PointServer = 1) AS s1, count(*) FILTER (WHERE PointServer = 1 AND PointWinner = 1) AS w1,
    count(*) FILTER (WHERE PointServer = 2) AS s2, count(*) FILTER (WHERE PointServer = 2 AND PointWinner = 2) AS w2
  FROM slam_points GROUP BY match_id
), s AS (
  SELECT tour, m.match_id, player1 AS player_name, coalesce(s1, 0) AS served, coalesce(w1, 0) AS won FROM m LEFT JOIN c USING (match_id)
  UNION ALL
  SELECT tour, m.match_id, player2, coalesce(s2, 0), coalesce(w2, 0) FROM m LEFT JOIN c USING (match_id)
)
SELECT tour, player_name, count(DISTINCT match_id)::BIGINT AS matches, sum(served)::BIGINT AS serve_points,
  sum(won)::BIGINT AS serve_won, sum(won)::DOUBLE / nullif(sum(served), 0) AS serve_won_share
FROM s WHERE player_name IS NOT NULL GROUP BY ALL

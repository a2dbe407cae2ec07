-- Per player, serving and returning: the share of points won, plain and weighed by how much each point swings its game.
WITH m AS (
  SELECT DISTINCT ON (match_id) match_id, player1, player2,
    CASE WHEN regexp_matches(split_part(match_id, '-', 3), '^(MS|1)') THEN 'atp' ELSE 'wta' END AS tour
  FROM slam_matches WHERE regexp_matches(split_part(match_id, '-', 3), '^(MS|WS|1|2)')
), p AS (
  SELECT match_id, SetNo, GameNo, TRY_CAST(PointNumber AS BIGINT) AS num, PointServer AS server, PointWinner AS won_by, GameWinner AS game_to
  FROM (SELECT DISTINCT * FROM slam_points) JOIN m USING (match_id)
  WHERE PointServer IN (1, 2) AND PointWinner IN (1, 2) AND regexp_full_match(PointNumber, '[0-9]+')
    AND TRY_CAST(PointNumber AS BIGINT) > 0 AND SetNo IS NOT NULL AND GameNo IS NOT NULL
), g AS (
  SELECT match_id, SetNo, GameNo, list(game_to ORDER BY num)[-1] AS game_to FROM p GROUP BY ALL
  HAVING min(server) = max(server) AND count(*) = count(DISTINCT num)
), s AS (
  SELECT p.match_id, p.num, p.server, p.won_by = p.server AS won, g.game_to = p.server AS game_won,
    count(q.num) FILTER (WHERE q.won_by = p.server) AS own, count(q.num) FILTER (WHERE q.won_by <> p.server) AS other
  FROM g JOIN p USING (match_id, SetNo, GameNo)
    LEFT JOIN p q ON q.match_id = p.match_id AND q.SetNo = p.SetNo AND q.GameNo = p.GameNo AND q.num < p.num
  WHERE g.game_to IN (1, 2)
  GROUP BY p.match_id, p.SetNo, p.GameNo, p.num, p.server, p.won_by, g.game_to
), d AS (
  SELECT *, CASE WHEN own > 3 AND other > 3 THEN own - least(own, other) + 3 ELSE own END AS a,
    CASE WHEN own > 3 AND other > 3 THEN other - least(own, other) + 3 ELSE other END AS b FROM s
), w AS (
  SELECT a, b, greatest(coalesce(avg(game_won::INTEGER) FILTER (WHERE won) - avg(game_won::INTEGER) FILTER (WHERE NOT won), 0), 0) AS weight
  FROM d GROUP BY a, b
), e AS (
  SELECT tour, CASE server WHEN 1 THEN player1 ELSE player2 END AS name, true AS serving, won, weight FROM d JOIN w USING (a, b) JOIN m USING (match_id)
  UNION ALL
  SELECT tour, CASE server WHEN 1 THEN player2 ELSE player1 END, false, NOT won, weight FROM d JOIN w USING (a, b) JOIN m USING (match_id)
)
SELECT tour, regexp_replace(regexp_replace(trim(name), ' +', ' ', 'g'), '^([^ ])[^ ]*', '\1') AS player_key, serving,
  count(*)::BIGINT AS points, avg(won::INTEGER) AS win_share,
  CASE WHEN sum(weight) > 0 THEN sum(weight * won::INTEGER) / sum(weight) END AS pressure_share
FROM e WHERE name IS NOT NULL GROUP BY ALL

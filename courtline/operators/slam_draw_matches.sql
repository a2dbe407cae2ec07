-- Singles match lists split into ATP and WTA draws by match number, with the slam surface.
WITH m AS (
  SELECT *, split_part(match_id, '-', 3) AS num FROM slam_matches
)
SELECT
  CASE WHEN starts_with(num, 'MS') OR starts_with(num, '1') THEN 'atp'
       WHEN starts_with(num, 'WS') OR starts_with(num, '2') THEN 'wta' END AS tour,
  year::INTEGER AS season, slam, match_id, num AS match_num, player1, player2, winner::INTEGER AS winner,
  CASE slam WHEN 'frenchopen' THEN 'clay' WHEN 'wimbledon' THEN 'grass' ELSE 'hard' END AS surface
FROM m
WHERE starts_with(num, 'MS') OR starts_with(num, '1') OR starts_with(num, 'WS') OR starts_with(num, '2')

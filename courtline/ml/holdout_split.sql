-- Labelled feature rows with the training label and the hash-fixed 10% holdout flag.
SELECT match_id, CASE WHEN winner = 2 THEN 0.0 ELSE winner::DOUBLE END AS label,
  (('0x' || substr(md5('0:' || match_id), 1, 8))::BIGINT % 100) < 10 AS is_test
FROM (
WITH d AS (
  SELECT CASE WHEN starts_with(split_part(match_id, '-', 3), 'MS') OR starts_with(split_part(match_id, '-', 3), '1') THEN 'atp'
              WHEN starts_with(split_part(match_id, '-', 3), 'WS') OR starts_with(split_part(match_id, '-', 3), '2') THEN 'wta' END AS tour,
         year::INTEGER AS season, slam, match_id, player1, player2, winner::INTEGER AS winner,
         CASE slam WHEN 'frenchopen' THEN 'clay' WHEN 'wimbledon' THEN 'grass' ELSE 'hard' END AS surface
  FROM slam_matches
  WHERE regexp_matches(split_part(match_id, '-', 3), '^(MS|WS|1|2)')
),
r AS (
  SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season,
    CASE lower(tourney_name) WHEN 'australian open' THEN 'ausopen' WHEN 'roland garros' THEN 'frenchopen'
      WHEN 'wimbledon' THEN 'wimbledon' WHEN 'us open' THEN 'usopen' END AS slam, *
  FROM tour_matches
  WHERE lower(tourney_name) IN ('australian open', 'roland garros', 'wimbledon', 'us open')
), pr AS (
  SELECT *, regexp_replace(name, '^([^ ])[^ ]*', '\1') AS join_name FROM (
    SELECT tour, season, slam, winner_name AS name, winner_age AS age, winner_rank AS rank, winner_rank_points AS rank_points FROM r
    UNION
    SELECT tour, season, slam, loser_name, loser_age, loser_rank, loser_rank_points FROM r)
),
pc AS (
  SELECT split_part(source_file, '-', 1)::INTEGER AS season, split_part(source_file, '-', 2) AS slam
  FROM slam_points GROUP BY ALL
), ce AS (
  SELECT DISTINCT d.tour, d.season, d.slam FROM d
  JOIN pc ON pc.season = d.season AND pc.slam = d.slam
  JOIN r ON r.tour = d.tour AND r.season = d.season AND r.slam = d.slam
),
pl AS (
  SELECT match_id, ElapsedTime, SetNo, P1GamesWon, P2GamesWon, SetWinner, GameNo, GameWinner,
    CASE WHEN starts_with(PointNumber, '0') THEN 0 ELSE PointNumber::INTEGER END AS PointNumber,
    PointWinner, PointServer, Speed_MPH, Speed_KMH, Rally, RallyCount, ServeIndicator, ServeNumber,
    P1DistanceRun, P2DistanceRun,
    CASE WHEN P1Score = 'AD' THEN 45 ELSE P1Score::INTEGER END AS P1Score,
    CASE WHEN P2Score = 'AD' THEN 45 ELSE P2Score::INTEGER END AS P2Score,
    P1PointsWon, P2PointsWon, P1Ace, P2Ace, P1Winner, P2Winner, P1DoubleFault, P2DoubleFault, P1UnfErr, P2UnfErr
  FROM slam_points
),
ep AS (
  SELECT m.match_id, m.surface, m.player1, m.player2, m.winner,
    substr(m.match_id, length(m.match_id) - 2, 1)::INTEGER AS round,
    a.age, a.rank, a.rank_points, b.age AS age_p2, b.rank AS rank_p2, b.rank_points AS rank_points_p2,
    pl.ElapsedTime, pl.SetNo, pl.P1GamesWon, pl.P2GamesWon, pl.SetWinner, pl.GameNo, pl.GameWinner, pl.PointNumber,
    pl.PointWinner, pl.PointServer, pl.Speed_MPH, pl.Speed_KMH, pl.Rally, pl.RallyCount, pl.ServeIndicator,
    pl.ServeNumber, pl.P1DistanceRun, pl.P2DistanceRun, pl.P1Score, pl.P2Score, pl.P1PointsWon, pl.P2PointsWon,
    pl.P1Ace, pl.P2Ace, pl.P1Winner, pl.P2Winner, pl.P1DoubleFault, pl.P2DoubleFault, pl.P1UnfErr, pl.P2UnfErr,
    m.tour, m.season, m.slam
  FROM (SELECT * FROM d WHERE (tour, season, slam) IN (SELECT (tour, season, slam) FROM ce)) m
  LEFT JOIN pr a ON a.tour = m.tour AND a.season = m.season AND a.slam = m.slam
    AND a.join_name = regexp_replace(m.player1, '^([^ ])[^ ]*', '\1')
  LEFT JOIN pr b ON b.tour = m.tour AND b.season = m.season AND b.slam = m.slam
    AND b.join_name = regexp_replace(m.player2, '^([^ ])[^ ]*', '\1')
  LEFT JOIN pl ON pl.match_id = m.match_id
), lab AS (
  SELECT match_id AS key, arg_max(winner, line_no) AS label FROM match_winners GROUP BY match_id
), f AS (
  SELECT ep.*, coalesce(ep.winner, CASE WHEN lab.label = 0 THEN 2 ELSE lab.label END) AS w,
    coalesce(ServeIndicator, ServeNumber) AS serve
  FROM ep LEFT JOIN lab ON lab.key = regexp_replace(regexp_replace(ep.match_id, 'MS', '1'), 'WS', '2')
), g AS (
  SELECT match_id, trunc(avg(w))::INTEGER AS winner, trunc(avg(season))::BIGINT - 2011 AS year,
    trunc(avg(CASE surface WHEN 'clay' THEN -1 WHEN 'hard' THEN 0 WHEN 'grass' THEN 1 END))::INTEGER AS surface,
    avg(age) / 50.0 AS p1_age, avg(age_p2) / 50.0 AS p2_age,
    avg(rank_points) / 18000.0 AS p1_rank_points, avg(rank_points_p2) / 18000.0 AS p2_rank_points,
    (count(*) FILTER (WHERE PointServer = 1 AND serve = 1 AND PointWinner = 1))::DOUBLE / nullif(count(*) FILTER (WHERE PointServer = 1 AND serve = 1), 0) AS p1_first_won,
    (count(*) FILTER (WHERE PointServer = 1 AND serve = 2 AND PointWinner = 1))::DOUBLE / nullif(count(*) FILTER (WHERE PointServer = 1 AND serve = 2), 0) AS p1_secnd_won,
    (count(*) FILTER (WHERE PointServer = 2 AND serve = 1 AND PointWinner = 2))::DOUBLE / nullif(count(*) FILTER (WHERE PointServer = 2 AND serve = 1), 0) AS p2_first_won,
    (count(*) FILTER (WHERE PointServer = 2 AND serve = 2 AND PointWinner = 2))::DOUBLE / nullif(count(*) FILTER (WHERE PointServer = 2 AND serve = 2), 0) AS p2_secnd_won,
    coalesce(sum(P1Winner), 0)::DOUBLE / CASE WHEN coalesce(sum(P1UnfErr), 0) = 0 THEN 1 ELSE coalesce(sum(P1UnfErr), 0) END AS p1_win_err,
    coalesce(sum(P2Winner), 0)::DOUBLE / CASE WHEN coalesce(sum(P2UnfErr), 0) = 0 THEN 1 ELSE coalesce(sum(P2UnfErr), 0) END AS p2_win_err
  FROM f GROUP BY match_id
), feats AS (
  SELECT * FROM g
  WHERE year IS NOT NULL AND surface IS NOT NULL AND p1_age IS NOT NULL AND p2_age IS NOT NULL
    AND p1_rank_points IS NOT NULL AND p2_rank_points IS NOT NULL AND p1_first_won IS NOT NULL
    AND p1_secnd_won IS NOT NULL AND p2_first_won IS NOT NULL AND p2_secnd_won IS NOT NULL
    AND p1_win_err IS NOT NULL AND p2_win_err IS NOT NULL
)
SELECT * FROM feats
WHERE year BETWEEN 0 AND 14
  AND (contains(match_id, 'ausopen') OR contains(match_id, 'frenchopen') OR contains(match_id, 'wimbledon') OR contains(match_id, 'usopen'))
ORDER BY match_id
) WHERE winner IS NOT NULL

-- Point log with typed scores and point numbers; season and slam from the file name.
SELECT match_id, ElapsedTime, SetNo, P1GamesWon, P2GamesWon, SetWinner, GameNo, GameWinner,
  CASE WHEN starts_with(PointNumber, '0') THEN 0 ELSE PointNumber::INTEGER END AS PointNumber,
  PointWinner, PointServer, Speed_KMH, Rally,
  CASE WHEN P1Score = 'AD' THEN 45 ELSE P1Score::INTEGER END AS P1Score,
  CASE WHEN P2Score = 'AD' THEN 45 ELSE P2Score::INTEGER END AS P2Score,
  P1PointsWon, P2PointsWon, P1Ace, P2Ace, P1Winner, P2Winner, P1DoubleFault, P2DoubleFault, P1UnfErr, P2UnfErr,
  P1DistanceRun, P2DistanceRun, ServeIndicator, ServeNumber, Speed_MPH, RallyCount, P1NetPoint, P2NetPoint,
  P1NetPointWon, P2NetPointWon, P1BreakPoint, P2BreakPoint, P1BreakPointWon, P2BreakPointWon,
  ServeWidth, ServeDepth, ReturnDepth,
  split_part(source_file, '-', 1)::INTEGER AS season, split_part(source_file, '-', 2) AS slam
FROM slam_points

-- Listed matches that have no point log.
SELECT DISTINCT match_id, year::INTEGER AS season, slam
FROM slam_matches
WHERE match_id NOT IN (SELECT match_id FROM slam_points)

-- Serves, mean and top serve speed (mph) per slam event.
WITH p AS (
  SELECT split_part(source_file, '-', 1)::INTEGER AS season, split_part(source_file, '-', 2) AS slam, coalesce(Speed_MPH, trunc(Speed_KMH::DOUBLE / 1.60934::DOUBLE)::BIGINT) AS mph, PointServer FROM slam_points
)
SELECT season, slam, count(*)::BIGINT AS serves, avg(mph)::DOUBLE AS avg_mph, max(mph) AS max_mph
FROM p WHERE PointServer IN (1, 2) AND mph > 0 GROUP BY season, slam

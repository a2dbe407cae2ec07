-- Rally-length distribution per court surface.
WITH p AS (SELECT CASE split_part(source_file, '-', 2) WHEN 'frenchopen' THEN 'clay' WHEN 'wimbledon' THEN 'grass' ELSE 'hard' END AS surface, coalesce(Rally, RallyCount) AS rally_count, PointServer FROM slam_points),
c AS (SELECT surface, rally_count::INTEGER AS rally_count, count(*)::BIGINT AS points FROM p
      WHERE PointServer IN (1, 2) AND rally_count IS NOT NULL GROUP BY ALL)
SELECT surface, rally_count, points, points::DOUBLE / sum(points) OVER (PARTITION BY surface) AS share FROM c

-- Expected source files for 2011-2024 and how many rows each holds.
WITH s AS (SELECT range::INTEGER AS season FROM range(2011, 2025)),
e AS (
  SELECT 'tour' AS kind, t.tour, season, NULL::VARCHAR AS slam, t.tour || '_matches_' || season || '.csv' AS source_file
  FROM s, (VALUES ('atp'), ('wta')) t(tour)
  UNION ALL
  SELECT k.kind, NULL, season, g.slam, season || '-' || g.slam || '-' || k.kind || '.csv'
  FROM s, (VALUES ('ausopen'), ('frenchopen'), ('wimbledon'), ('usopen')) g(slam), (VALUES ('matches'), ('points')) k(kind)
), c AS (
  SELECT 'tour' AS kind, source_file, count(*) AS n FROM tour_matches GROUP BY source_file
  UNION ALL SELECT 'matches', source_file, count(*) FROM slam_matches GROUP BY source_file
  UNION ALL SELECT 'points', source_file, count(*) FROM slam_points GROUP BY source_file
)
SELECT e.kind, e.tour, e.season, e.slam, e.source_file, coalesce(c.n, 0)::BIGINT AS row_count, coalesce(c.n, 0) > 0 AS present
FROM e LEFT JOIN c ON c.kind = e.kind AND c.source_file = e.source_file

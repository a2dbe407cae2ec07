-- Per tour row: tournament tier, round number and ranking points for winner and loser.
WITH o(event, points) AS (VALUES
  ('London Olympics', 0), ('Rio Olympics', 0), ('Tokyo Olympics', 0), ('Paris Olympics', 0),
  ('ATP Next Gen Finals', 0), ('Us Open', 2000), ('Cagliari', 250), ('Marbella', 250)), tiers AS (
  SELECT event, max(points)::BIGINT AS points FROM event_tiers WHERE event NOT IN (SELECT event FROM o) GROUP BY event
  UNION ALL SELECT event, points::BIGINT FROM o
), aw(tier, rnd, pw, pl) AS (VALUES
  (2000, 1, 45, 10), (2000, 2, 45, 35), (2000, 3, 90, 45), (2000, 4, 180, 90), (2000, 5, 360, 180), (2000, 6, 480, 360), (2000, 7, 800, 480),
  (1500, 5, 200, 0), (1500, 6, 400, 0), (1500, 7, 500, 400),
  (1000, 1, 0, 0), (1000, 2, 45, 10), (1000, 3, 45, 35), (1000, 4, 90, 45), (1000, 5, 180, 90), (1000, 6, 240, 180), (1000, 7, 400, 240),
  (500, 1, 0, 0), (500, 2, 20, 0), (500, 3, 25, 20), (500, 4, 45, 25), (500, 5, 90, 45), (500, 6, 120, 90), (500, 7, 200, 120),
  (250, 1, 0, 0), (250, 2, 5, 0), (250, 3, 15, 5), (250, 4, 25, 15), (250, 5, 45, 25), (250, 6, 60, 45), (250, 7, 100, 60)), t AS (
  SELECT source_file, tourney_name, round, coalesce(tiers.points, 0)::BIGINT AS tour_points, (CASE round WHEN 'R128' THEN 1 WHEN 'R64' THEN 2 WHEN 'R32' THEN 3 WHEN 'R16' THEN 4 WHEN 'QF' THEN 5 WHEN 'RR' THEN 5 WHEN 'SF' THEN 6 WHEN 'F' THEN 7 ELSE 0 END)::INTEGER AS round_no
  FROM tour_matches LEFT JOIN tiers ON tiers.event = tour_matches.tourney_name
)
SELECT source_file, tourney_name, round, tour_points, round_no,
  coalesce(aw.pw, 0)::BIGINT AS points_winner, coalesce(aw.pl, 0)::BIGINT AS points_loser
FROM t LEFT JOIN aw ON aw.tier = t.tour_points AND aw.rnd = t.round_no

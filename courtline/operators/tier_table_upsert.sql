-- Tier file with the fixed override entries upserted.
WITH o(event, points) AS (VALUES
  ('London Olympics', 0), ('Rio Olympics', 0), ('Tokyo Olympics', 0), ('Paris Olympics', 0),
  ('ATP Next Gen Finals', 0), ('Us Open', 2000), ('Cagliari', 250), ('Marbella', 250))
SELECT event, max(points)::BIGINT AS points FROM event_tiers WHERE event NOT IN (SELECT event FROM o) GROUP BY event
UNION ALL
SELECT event, points::BIGINT FROM o

-- After each match of each tour player: share won and ranking points gained over the last ten matches.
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
  SELECT *, lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    strptime(replace(tourney_date, '-', ''), '%Y%m%d')::TIMESTAMP AS played,
    (CASE round WHEN 'R128' THEN 1 WHEN 'R64' THEN 2 WHEN 'R32' THEN 3 WHEN 'R16' THEN 4 WHEN 'QF' THEN 5 WHEN 'RR' THEN 5 WHEN 'SF' THEN 6 WHEN 'F' THEN 7 ELSE 0 END)::INTEGER AS round_no
  FROM tour_matches WHERE tourney_date IS NOT NULL
), r AS (
  SELECT t.*, coalesce(aw.pw, 0)::BIGINT AS pw, coalesce(aw.pl, 0)::BIGINT AS pl
  FROM t LEFT JOIN tiers ON tiers.event = t.tourney_name
    LEFT JOIN aw ON aw.tier = tiers.points AND aw.rnd = t.round_no
  WHERE tour IN ('atp', 'wta')
), e AS (
  SELECT tour, winner_id AS player_id, played AS tourney_date, round_no, tourney_id, match_num, loser_id AS opponent_id, true AS won, pw AS award
  FROM r WHERE winner_id IS NOT NULL
  UNION
  SELECT tour, loser_id, played, round_no, tourney_id, match_num, winner_id, false, pl FROM r WHERE loser_id IS NOT NULL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY tour, player_id ORDER BY tourney_date NULLS FIRST, round_no NULLS FIRST,
    tourney_id NULLS FIRST, match_num NULLS FIRST, opponent_id NULLS FIRST, won NULLS FIRST, award NULLS FIRST) AS match_no
  FROM e
)
SELECT n.tour, n.player_id, n.match_no, n.tourney_date, n.round_no, n.tourney_id, n.match_num, n.opponent_id, n.won, n.award,
  count(*)::BIGINT AS window_matches, avg(w.won::INTEGER) AS win_share, sum(w.award)::BIGINT AS points_gained
FROM n JOIN n w ON w.tour = n.tour AND w.player_id = n.player_id AND w.match_no BETWEEN n.match_no - 9 AND n.match_no
GROUP BY ALL

-- What was known before each tour match, counted match by match from all earlier ones.
WITH r AS (
  SELECT DISTINCT tourney_id, tourney_name, surface, draw_size,
    CASE WHEN tourney_level IN ('A', 'M', 'F', 'G') THEN tourney_level END AS tourney_level,
    strptime(replace(tourney_date, '-', ''), '%Y%m%d')::TIMESTAMP AS tourney_date, match_num, winner_id, winner_name, winner_hand,
    winner_age, loser_id, loser_name, loser_hand, loser_age, score, best_of, round, minutes, winner_rank, winner_rank_points,
    loser_rank, loser_rank_points, lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season
  FROM tour_matches
  WHERE tourney_date IS NOT NULL AND winner_id <> loser_id AND regexp_matches(lower(source_file), '^(atp|wta)_matches_[0-9]+\.csv$')
), m AS (
  SELECT *, row_number() OVER () AS n, winner_id < loser_id AS a_won, least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b,
    (CASE round WHEN 'R128' THEN 1 WHEN 'R64' THEN 2 WHEN 'R32' THEN 3 WHEN 'R16' THEN 4 WHEN 'QF' THEN 5 WHEN 'RR' THEN 5 WHEN 'SF' THEN 6 WHEN 'F' THEN 7 ELSE 0 END)::INTEGER AS round_no
  FROM r
), s AS (
  SELECT n, tour, tourney_date, round_no, surface, player_a AS player, a_won AS won FROM m
  UNION ALL SELECT n, tour, tourney_date, round_no, surface, player_b, NOT a_won FROM m
), k AS (
  SELECT s.n, s.player, avg(b.won::INTEGER) FILTER (b.tourney_date >= s.tourney_date - INTERVAL 365 DAYS) AS form,
    avg(b.won::INTEGER) FILTER (b.surface = s.surface) AS surface_share
  FROM s JOIN s b ON b.tour = s.tour AND b.player = s.player AND (b.tourney_date, b.round_no) < (s.tourney_date, s.round_no)
  GROUP BY ALL
), h AS (
  SELECT m.n, count(*) AS meetings, count(*) FILTER (b.a_won) AS won
  FROM m JOIN m b ON b.tour = m.tour AND b.player_a = m.player_a AND b.player_b = m.player_b
    AND (b.tourney_date, b.round_no) < (m.tourney_date, m.round_no)
  GROUP BY ALL
)
SELECT m.tour, m.season, m.tourney_id, m.tourney_date, m.round_no, m.match_num, m.surface, m.player_a, m.player_b,
  CASE WHEN a_won THEN winner_rank_points ELSE loser_rank_points END AS a_rank_points,
  CASE WHEN a_won THEN loser_rank_points ELSE winner_rank_points END AS b_rank_points,
  a.form AS a_form, b.form AS b_form, a.surface_share AS a_surface_share, b.surface_share AS b_surface_share,
  coalesce(h.meetings, 0)::BIGINT AS meetings, coalesce(h.won, 0)::BIGINT AS a_meetings_won, a_won
FROM m LEFT JOIN k a ON a.n = m.n AND a.player = m.player_a LEFT JOIN k b ON b.n = m.n AND b.player = m.player_b LEFT JOIN h ON h.n = m.n

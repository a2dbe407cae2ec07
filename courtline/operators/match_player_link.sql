-- Each slam match with the player ids and winner of the only tour result that fits.
WITH m AS (
  SELECT DISTINCT match_id, CASE WHEN regexp_matches(split_part(match_id, '-', 3), '^(MS|1)') THEN 'atp' ELSE 'wta' END AS tour,
    year AS season, slam, match_id[-3] AS digit,
    trim(regexp_replace(lower(strip_accents(player1)), ' +', ' ', 'g')) AS n1, trim(regexp_replace(lower(strip_accents(player2)), ' +', ' ', 'g')) AS n2
  FROM slam_matches WHERE regexp_matches(split_part(match_id, '-', 3), '^(MS|WS|1|2)')
), t AS (
  SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season,
    CASE lower(tourney_name) WHEN 'australian open' THEN 'ausopen' WHEN 'roland garros' THEN 'frenchopen'
      WHEN 'wimbledon' THEN 'wimbledon' WHEN 'us open' THEN 'usopen' END AS slam,
    CASE round WHEN 'R128' THEN '1' WHEN 'R64' THEN '2' WHEN 'R32' THEN '3' WHEN 'R16' THEN '4' WHEN 'QF' THEN '5' WHEN 'RR' THEN '5' WHEN 'SF' THEN '6' WHEN 'F' THEN '7' ELSE '0' END AS digit,
    winner_id, loser_id,
    trim(regexp_replace(lower(strip_accents(winner_name)), ' +', ' ', 'g')) AS nw, trim(regexp_replace(lower(strip_accents(loser_name)), ' +', ' ', 'g')) AS nl
  FROM tour_matches
), mk AS (
  SELECT *, regexp_replace(n1, '^([^ ])[^ ]*', '\1') AS k1, regexp_replace(n2, '^([^ ])[^ ]*', '\1') AS k2 FROM m
), tk AS (
  SELECT *, regexp_replace(nw, '^([^ ])[^ ]*', '\1') AS kw, regexp_replace(nl, '^([^ ])[^ ]*', '\1') AS kl FROM t
), p AS (
  SELECT match_id, winner_id AS player1_id, loser_id AS player2_id, 1 AS winner FROM mk JOIN tk USING (tour, season, slam, digit) WHERE kw = k1 AND kl = k2
  UNION SELECT match_id, loser_id, winner_id, 2 FROM mk JOIN tk USING (tour, season, slam, digit) WHERE kw = k2 AND kl = k1
), c AS (
  SELECT match_id, count(*) AS candidates, any_value(struct_pack(a := player1_id, b := player2_id, w := winner)) AS answer FROM p GROUP BY match_id
)
SELECT m.match_id, coalesce(candidates, 0)::BIGINT AS candidates, CASE WHEN candidates = 1 THEN answer.a END AS player1_id,
  CASE WHEN candidates = 1 THEN answer.b END AS player2_id, CASE WHEN candidates = 1 THEN answer.w END::INTEGER AS winner
FROM (SELECT DISTINCT match_id FROM m) m LEFT JOIN c USING (match_id)

-- Champion and runner-up of each tournament edition, from its final rows.
SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season, tourney_id, tourney_name, winner_name AS champion, loser_name AS runner_up, count(*)::BIGINT AS final_rows
FROM tour_matches WHERE round = 'F' GROUP BY ALL

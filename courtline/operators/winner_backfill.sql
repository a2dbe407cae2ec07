-- Winner of each listed singles match: the match list first, then the label file's last line.
WITH d AS (
  SELECT match_id, max(winner)::INTEGER AS listed
  FROM slam_matches
  WHERE regexp_matches(split_part(match_id, '-', 3), '^(MS|WS|1|2)')
  GROUP BY match_id
), l AS (
  SELECT match_id AS key, arg_max(winner, line_no) AS label FROM match_winners GROUP BY match_id
)
SELECT d.match_id,
  coalesce(listed, CASE WHEN label = 0 THEN 2 ELSE label END)::INTEGER AS winner,
  CASE WHEN listed IS NOT NULL THEN 'match_list' WHEN label IS NOT NULL THEN 'label_file' END AS source
FROM d LEFT JOIN l ON l.key = regexp_replace(regexp_replace(d.match_id, 'MS', '1'), 'WS', '2')

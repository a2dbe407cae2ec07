-- Point logs whose match id appears in no match list.
SELECT match_id, count(*)::BIGINT AS point_rows
FROM slam_points
WHERE match_id NOT IN (SELECT match_id FROM slam_matches)
GROUP BY match_id

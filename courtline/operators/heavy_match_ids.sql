-- Match ids holding at least 1% of all point rows, with their share.
WITH c AS (SELECT match_id, count(*) AS n FROM slam_points GROUP BY match_id)
SELECT match_id, n::DOUBLE / (SELECT count(*) FROM slam_points) AS estimated_share
FROM c WHERE n >= 0.01 * (SELECT count(*) FROM slam_points)

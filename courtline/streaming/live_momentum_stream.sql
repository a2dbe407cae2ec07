WITH counted AS (
    SELECT DISTINCT match_id, point_no, set_no, server, winner, point_time
    FROM live_points
    WHERE arrived_at BETWEEN point_time AND point_time + INTERVAL 10 MINUTES
)
SELECT match_id, time_bucket(INTERVAL 10 MINUTES, point_time, TIMESTAMP '1970-01-01') AS window_start,
       count(*) AS points,
       count(*) FILTER (winner = 1) AS p1_points,
       count(*) FILTER (winner = 2) AS p2_points,
       count(*) FILTER (winner = 1) / count(*) AS p1_share
FROM counted
WHERE winner IN (1, 2)
GROUP BY ALL

WITH counted AS (
    SELECT DISTINCT match_id, point_no, set_no, server, winner, point_time
    FROM live_points
    WHERE arrived_at BETWEEN point_time AND point_time + INTERVAL 10 MINUTES
), marked AS (
    SELECT *, coalesce(point_time - lag(point_time) OVER points >= INTERVAL 20 MINUTES, true) AS begins
    FROM counted
    WINDOW points AS (PARTITION BY match_id ORDER BY point_time)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY match_id ORDER BY point_time) AS stretch
    FROM marked
)
SELECT match_id, min(point_time) AS started_at, max(point_time) AS ended_at, count(*) AS points
FROM numbered
GROUP BY match_id, stretch

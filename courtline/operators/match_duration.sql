-- Length of each logged match from its largest valid elapsed-time reading.
WITH p AS (
  SELECT match_id, CASE WHEN regexp_matches(ElapsedTime, '^[0-9]+:[0-5][0-9]:[0-5][0-9]$')
    THEN split_part(ElapsedTime, ':', 1)::BIGINT * 3600 + split_part(ElapsedTime, ':', 2)::BIGINT * 60 + split_part(ElapsedTime, ':', 3)::BIGINT END AS secs
  FROM slam_points
)
SELECT match_id, max(secs) AS duration_seconds, count(secs)::BIGINT AS timed_points FROM p GROUP BY match_id

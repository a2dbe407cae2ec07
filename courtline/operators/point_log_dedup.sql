-- Per match: all point rows, distinct rows and the size of its largest group of identical rows.
WITH g AS (SELECT *, count(*) AS copies FROM slam_points GROUP BY ALL)
SELECT match_id, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, max(copies)::BIGINT AS max_copies
FROM g GROUP BY match_id

-- Point rows per source file and validation outcome; one copy of each group of identical valid rows is valid.
WITH t AS (
  SELECT *, CASE
    WHEN match_id NOT IN (SELECT match_id FROM slam_matches) THEN 'orphan_match'
    WHEN P1Score IS NULL OR P2Score IS NULL OR P1Score NOT IN ('0', '15', '30', '40', 'AD') OR P2Score NOT IN ('0', '15', '30', '40', 'AD') THEN 'bad_score'
    WHEN PointNumber IS NULL OR NOT (regexp_matches(PointNumber, '^[0-9]+$') OR starts_with(PointNumber, '0')) THEN 'bad_point_number'
    WHEN PointServer IS NULL OR PointWinner IS NULL OR PointServer NOT IN (0, 1, 2) OR PointWinner NOT IN (0, 1, 2) THEN 'bad_player_code'
  END AS early
  FROM slam_points
), v AS (
  SELECT * EXCLUDE (early), count(*) AS c FROM t WHERE early IS NULL GROUP BY ALL
)
SELECT source_file, early AS outcome, count(*)::BIGINT AS row_count FROM t WHERE early IS NOT NULL GROUP BY ALL
UNION ALL SELECT source_file, 'valid', count(*)::BIGINT FROM v GROUP BY ALL
UNION ALL SELECT source_file, 'duplicate', sum(c - 1)::BIGINT FROM v GROUP BY ALL HAVING sum(c - 1) > 0

-- How matches ended, per tour and season.
SELECT lower(regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 1)) AS tour,
    regexp_extract(source_file, '^([A-Za-z]+)_matches_([0-9]+)\.csv$', 2)::INTEGER AS season,
  CASE WHEN score IS NULL THEN 'missing'
       WHEN upper(trim(score)) = 'W/O' OR ends_with(upper(trim(score)), 'WALKOVER') THEN 'walkover'
       WHEN ends_with(upper(trim(score)), 'RET') THEN 'retired'
       WHEN ends_with(upper(trim(score)), 'DEF') THEN 'default'
       ELSE 'complete' END AS ending,
  count(*)::BIGINT AS matches
FROM tour_matches GROUP BY ALL

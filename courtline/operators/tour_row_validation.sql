-- Rows per tour source file and validation outcome.
SELECT source_file,
  CASE WHEN NOT coalesce(regexp_matches(source_file, '^(atp|wta)_matches_[0-9]{4}\.csv$'), false) THEN 'bad_file'
       WHEN tourney_date IS NULL OR NOT regexp_matches(replace(tourney_date, '-', ''), '^[0-9]{8}$')
         OR try_strptime(replace(tourney_date, '-', ''), '%Y%m%d') IS NULL THEN 'bad_date'
       ELSE 'valid' END AS outcome,
  count(*)::BIGINT AS row_count
FROM tour_matches GROUP BY ALL

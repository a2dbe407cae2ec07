-- Label-file match ids on two or more lines, and the label that finally counts.
SELECT match_id, count(*)::BIGINT AS lines, count(DISTINCT winner)::BIGINT AS distinct_winners,
  arg_max(winner, line_no)::INTEGER AS final_winner, count(DISTINCT winner) > 1 AS conflicting
FROM match_winners GROUP BY match_id HAVING count(*) >= 2

SELECT company_id,
    {whole_number employee_count} AS employee_count,
    {whole_number follower_count} AS follower_count,
    {instant time_recorded} AS time_recorded
FROM employee_counts
WHERE {whole_number employee_count} >= 0 AND {whole_number follower_count} >= 0

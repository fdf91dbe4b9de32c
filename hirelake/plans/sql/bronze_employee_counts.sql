SELECT file_path, cells[1] AS company_id, cells[2] AS employee_count, cells[3] AS follower_count,
    cells[4] AS time_recorded
FROM staged_csv_records
WHERE target_table = 'employee_counts' AND is_whole

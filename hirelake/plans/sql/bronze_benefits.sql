SELECT file_path, cells[1] AS job_id, cells[2] AS inferred, cells[3] AS type
FROM staged_csv_records
WHERE target_table = 'benefits' AND is_whole

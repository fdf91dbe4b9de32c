SELECT file_path, cells[1] AS job_id, cells[2] AS skill_abr
FROM staged_csv_records
WHERE target_table = 'job_skills' AND is_whole

SELECT file_path, target_table, stage_files.modified_at,
    unnest(json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]'))::VARCHAR AS data
FROM stage_files
JOIN stage_file_listing USING (file_path)
WHERE target_table IS NOT NULL AND file_path LIKE '%.json'

SELECT file_path, target_table, rows_loaded AS row_count
FROM bronze_load_audit
JOIN stage_file_listing USING (file_path)
WHERE rows_loaded > 0

WITH folders AS (
    SELECT file_path, status, regexp_replace(file_path, '[^/]*$', '') AS folder FROM bronze_load_audit
), sound_files AS (
    FROM folders WHERE folder NOT IN (SELECT folder FROM folders WHERE status = 'partial')
), sound_records AS (
    FROM staged_csv_records SEMI JOIN sound_files USING (file_path)
), sound_elements AS (
    FROM staged_json_elements SEMI JOIN sound_files USING (file_path)
), never_seen AS (
    WITH staged_csv_records AS (FROM sound_records),
        staged_json_elements AS (FROM sound_elements),
        bronze_job_postings AS ({include bronze_job_postings}),
        bronze_benefits AS ({include bronze_benefits}),
        bronze_employee_counts AS ({include bronze_employee_counts}),
        bronze_job_skills AS ({include bronze_job_skills})
    FROM ({include warehouse_full_refresh})
)
SELECT layer, object_name, warehouse_full_refresh.row_count AS rows_before, never_seen.row_count AS rows_after,
    never_seen.row_count AS rows_after_refresh
FROM warehouse_full_refresh
JOIN never_seen USING (layer, object_name)

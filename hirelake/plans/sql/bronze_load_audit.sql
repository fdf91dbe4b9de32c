WITH verdicts AS (
    SELECT file_path, is_whole FROM staged_csv_records
    UNION ALL
    SELECT file_path, true FROM staged_json_elements
    UNION ALL
    SELECT file_path, false
    FROM stage_files
    JOIN stage_file_listing USING (file_path)
    WHERE target_table IS NOT NULL AND file_path LIKE '%.json' AND file_text <> '' AND NOT json_valid(file_text)
)
SELECT file_path,
    CASE
        WHEN target_table IS NULL THEN 'ignored'
        WHEN count(is_whole) = 0 THEN 'empty'
        WHEN bool_and(is_whole) THEN 'loaded'
        WHEN bool_or(is_whole) THEN 'partial'
        ELSE 'failed'
    END AS status,
    count(*) FILTER (is_whole) AS rows_loaded,
    count(*) FILTER (NOT is_whole) AS rows_rejected
FROM stage_file_listing
LEFT JOIN verdicts USING (file_path)
GROUP BY file_path, target_table

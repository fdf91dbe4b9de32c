WITH lines AS (
    SELECT file_path, target_table,
        unnest(regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
    FROM stage_files
    JOIN stage_file_listing USING (file_path)
    WHERE target_table IS NOT NULL AND file_path LIKE '%.csv'
)
SELECT file_path, target_table,
    [nullif(CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END, '')
        FOR text IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells,
    len(cells) = CASE target_table
        WHEN 'job_postings' THEN 27 WHEN 'employee_counts' THEN 4 WHEN 'benefits' THEN 3 ELSE 2
    END AS is_whole
FROM lines

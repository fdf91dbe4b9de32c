WITH both_sides AS (
    SELECT 'loaded' AS side, * FROM job_postings
    UNION ALL SELECT 'staged', * EXCLUDE (file_path) FROM bronze_job_postings
), typed AS (
    WITH job_postings AS (FROM both_sides) {include typed_postings}
), counts AS (
    SELECT side, count(outcome) AS total, count(*) FILTER (outcome = 'kept') AS "(kept row)",
        count(COLUMNS(* EXCLUDE (side, outcome)))
    FROM (VALUES ('loaded'), ('staged')) AS sides (side)
    LEFT JOIN typed USING (side)
    GROUP BY side
), measures AS (
    SELECT side, column_name, total, filled
    FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (side, total))))
    UNION ALL SELECT 'loaded', '(whole record)', count(*), count(*) FROM job_postings
    UNION ALL SELECT 'staged', '(whole record)', count(*), count(*) FILTER (is_whole)
    FROM staged_csv_records WHERE target_table = 'job_postings'
), shares AS (
    SELECT *, (total - filled) / nullif(total, 0) AS null_share,
        sum(total - filled) OVER same_column / nullif(sum(total) OVER same_column, 0) AS pooled
    FROM measures
    WINDOW same_column AS (PARTITION BY column_name)
)
SELECT loaded.column_name, loaded.total AS loaded_rows, loaded.null_share AS loaded_null_share,
    staged.total AS staged_rows, staged.null_share AS staged_null_share,
    (staged_null_share - loaded_null_share)
        / nullif(sqrt(loaded.pooled * (1 - loaded.pooled) * (1 / loaded_rows + 1 / staged_rows)), 0) AS z_score,
    (abs(staged_null_share - loaded_null_share) >= 0.05 AND abs(z_score) >= 3) IS TRUE AS drifted
FROM shares AS loaded
JOIN shares AS staged USING (column_name)
WHERE loaded.side = 'loaded' AND staged.side = 'staged'

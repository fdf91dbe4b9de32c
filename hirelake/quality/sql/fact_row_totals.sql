SELECT fact_name, total, source_rows, total - source_rows AS extra_rows, unmatched_rows
FROM (
    SELECT 'fact_job_postings' AS fact_name, count(*) AS total,
        (SELECT count(*) FROM silver_job_postings) AS source_rows,
        count(*) FILTER (company_id IS NULL) AS unmatched_rows
    FROM fact_job_postings
    UNION ALL
    SELECT 'fact_job_industries', count(*), (SELECT count(*) FROM silver_job_industries),
        count(*) FILTER (job_title IS NULL)
    FROM fact_job_industries
)

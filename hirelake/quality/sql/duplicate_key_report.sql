SELECT table_name, record_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM (
    SELECT 'job_postings' AS table_name, job_key AS record_id, copies
    FROM (SELECT *, count(*) AS copies FROM keyed_postings GROUP BY ALL)
    UNION ALL
    SELECT 'companies', company_id, copies FROM (SELECT *, count(*) AS copies FROM silver_companies GROUP BY ALL)
)
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

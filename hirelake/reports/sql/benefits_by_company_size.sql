WITH class_jobs AS (
    SELECT *, count(*) OVER (PARTITION BY company_size_label) AS all_jobs
    FROM (SELECT DISTINCT company_size_label, {whole_number job_id} AS job_key FROM fact_job_postings)
    WHERE job_key IS NOT NULL
)
SELECT company_size_label, benefit_type, count(*) AS jobs, count(*) FILTER (stated) AS stated_jobs,
    count(*) / all_jobs AS job_share
FROM class_jobs
JOIN benefits_of_jobs USING (job_key)
GROUP BY company_size_label, benefit_type, all_jobs

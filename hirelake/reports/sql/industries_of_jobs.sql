SELECT DISTINCT job_id AS job_key, industry_id
FROM silver_job_industries
WHERE job_id IS NOT NULL AND industry_id IS NOT NULL

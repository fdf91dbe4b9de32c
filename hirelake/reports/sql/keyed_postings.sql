SELECT *, {whole_number job_id} AS job_key, {whole_number company_name} AS company_id
FROM silver_job_postings

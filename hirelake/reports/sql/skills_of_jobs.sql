SELECT DISTINCT {whole_number job_id} AS job_key, skill_abr
FROM silver_job_skills
WHERE job_key IS NOT NULL AND skill_abr IS NOT NULL

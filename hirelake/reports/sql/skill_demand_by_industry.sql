WITH industry_jobs AS (
    SELECT *, count(*) OVER (PARTITION BY industry_id) AS all_jobs
    FROM industries_of_jobs
    WHERE job_key IN (SELECT job_key FROM keyed_postings)
)
SELECT industry_id, skill_abr, count(*) AS jobs, count(*) / all_jobs AS job_share,
    (row_number() OVER (PARTITION BY industry_id ORDER BY count(*) DESC, skill_abr))::INTEGER AS position
FROM industry_jobs
JOIN skills_of_jobs USING (job_key)
GROUP BY industry_id, skill_abr, all_jobs

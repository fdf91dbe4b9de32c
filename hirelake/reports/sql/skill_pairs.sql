WITH tags AS (
    SELECT *, count(*) OVER (PARTITION BY skill_abr) AS jobs FROM skills_of_jobs
)
SELECT a.skill_abr AS skill_a, b.skill_abr AS skill_b, count(*) AS jobs_both, a.jobs AS jobs_a, b.jobs AS jobs_b,
    count(*) * (SELECT count(DISTINCT job_key) FROM tags) / (a.jobs * b.jobs) AS lift
FROM tags AS a
JOIN tags AS b ON a.job_key = b.job_key AND a.skill_abr < b.skill_abr
GROUP BY a.skill_abr, b.skill_abr, a.jobs, b.jobs

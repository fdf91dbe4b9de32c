SELECT industry_id, job_title, avg(med_salary) AS avg_salary
FROM fact_job_industries
GROUP BY ALL
HAVING avg_salary IS NOT NULL
ORDER BY round(avg_salary, 4) DESC, industry_id NULLS LAST, job_title
LIMIT 10

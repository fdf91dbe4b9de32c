SELECT industry_id, job_title, count(job_title) AS nb_offres
FROM fact_job_industries
GROUP BY ALL
HAVING nb_offres > 0

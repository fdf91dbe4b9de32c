SELECT industry_id, count(*) AS nb_offres
FROM fact_job_industries
GROUP BY ALL
ORDER BY nb_offres DESC, industry_id NULLS LAST

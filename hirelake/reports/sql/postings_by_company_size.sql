SELECT company_size_label, count(*) AS nb_offres
FROM fact_job_postings
GROUP BY ALL
ORDER BY nb_offres DESC, company_size_label NULLS LAST

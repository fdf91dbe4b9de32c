SELECT industry AS secteur_activite, count(*) AS nb_offres
FROM fact_job_postings
JOIN silver_company_industries USING (company_id)
WHERE industry IS NOT NULL
GROUP BY ALL
ORDER BY nb_offres DESC, secteur_activite

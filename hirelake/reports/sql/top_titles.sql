SELECT * FROM title_counts
ORDER BY nb_offres DESC, industry_id NULLS LAST, job_title
LIMIT 10

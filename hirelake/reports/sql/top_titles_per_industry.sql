SELECT *, (row_number() OVER (PARTITION BY industry_id ORDER BY nb_offres DESC, job_title))::INTEGER AS position
FROM title_counts
QUALIFY position <= 10

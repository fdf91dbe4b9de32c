SELECT formatted_work_type, count(*) AS nb_offres
FROM dim_jobs
GROUP BY ALL
ORDER BY nb_offres DESC, formatted_work_type NULLS LAST

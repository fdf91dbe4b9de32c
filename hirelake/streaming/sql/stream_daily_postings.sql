SELECT original_listed_time::DATE AS listing_day, formatted_work_type, count(DISTINCT job_key) AS postings
FROM keyed_postings
WHERE job_key IS NOT NULL AND original_listed_time IS NOT NULL
GROUP BY ALL

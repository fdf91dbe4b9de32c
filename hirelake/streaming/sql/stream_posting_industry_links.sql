SELECT links.*, title AS job_title, med_salary, original_listed_time
FROM silver_job_industries AS links
JOIN keyed_postings ON job_key = links.job_id

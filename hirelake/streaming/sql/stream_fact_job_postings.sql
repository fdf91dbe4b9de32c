SELECT * FROM fact_job_postings

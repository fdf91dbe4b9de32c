SELECT links.*, job_title, min_salary, med_salary, max_salary, company_size_label
FROM silver_job_industries AS links
LEFT JOIN fact_job_postings AS facts ON links.job_id = {whole_number facts.job_id}

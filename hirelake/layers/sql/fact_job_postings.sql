SELECT job_id, company_name, title AS job_title, formatted_work_type, formatted_experience_level, location,
    remote_allowed, min_salary, med_salary, max_salary, pay_period, applies, views, original_listed_time,
    sponsored, employers.*
FROM silver_job_postings
LEFT JOIN (SELECT company_id, company_size_label, country, city FROM dim_companies) AS employers
    ON company_id = {whole_number company_name}

SELECT job_id, title AS job_title, formatted_work_type, formatted_experience_level, location, remote_allowed,
    work_type, coalesce(pay_period, 'Not specified') AS pay_period, currency, min_salary, med_salary, max_salary
FROM silver_job_postings

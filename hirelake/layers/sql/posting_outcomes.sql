SELECT *,
    CASE
        WHEN job_id IS NULL THEN 'no_job_id'
        WHEN coalesce(trim(title, ' '), '') = '' THEN 'no_title'
        WHEN company_name IS NULL THEN 'no_company'
        WHEN min_salary IS NOT NULL AND ({number min_salary} > 0) IS NOT TRUE THEN 'bad_min_salary'
        WHEN max_salary IS NOT NULL AND ({number max_salary} > 0) IS NOT TRUE THEN 'bad_max_salary'
        ELSE 'kept'
    END AS outcome
FROM job_postings

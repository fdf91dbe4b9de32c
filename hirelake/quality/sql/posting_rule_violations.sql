SELECT *
FROM (
    SELECT job_id, title, unnest([
        CASE WHEN min_salary > max_salary THEN 'min_above_max' END,
        CASE WHEN med_salary NOT BETWEEN min_salary AND max_salary THEN 'median_outside_range' END,
        CASE WHEN med_salary <= 0 THEN 'median_not_positive' END,
        CASE WHEN least(views, applies) < 0 THEN 'negative_count' END,
        CASE WHEN applies > views THEN 'applies_above_views' END,
        CASE WHEN coalesce(min_salary, med_salary, max_salary) IS NOT NULL AND pay_period || currency IS NULL
            THEN 'pay_without_unit' END,
        CASE WHEN coalesce(formatted_work_type, '') NOT IN (
            'Full-time', 'Part-time', 'Contract', 'Temporary', 'Internship', 'Volunteer', 'Other'
        ) THEN 'unknown_work_type' END
    ]) AS rule_name
    FROM silver_job_postings
)
WHERE rule_name IS NOT NULL

SELECT *, count(*) AS row_count
FROM (
    SELECT 'job_postings' AS table_name, outcome FROM posting_outcomes
    UNION ALL SELECT 'benefits', CASE WHEN type IS NULL THEN 'no_type' ELSE 'kept' END FROM benefits
    UNION ALL SELECT 'employee_counts',
        CASE
            WHEN ({whole_number employee_count} >= 0) IS NOT TRUE THEN 'bad_employee_count'
            WHEN ({whole_number follower_count} >= 0) IS NOT TRUE THEN 'bad_follower_count'
            ELSE 'kept'
        END
        FROM employee_counts
    UNION ALL SELECT 'job_skills', 'kept' FROM job_skills
    UNION ALL SELECT 'companies', 'kept' FROM companies
    UNION ALL SELECT 'company_industries', 'kept' FROM company_industries
    UNION ALL SELECT 'company_specialities', 'kept' FROM company_specialities
    UNION ALL SELECT 'job_industries', 'kept' FROM job_industries
)
GROUP BY ALL

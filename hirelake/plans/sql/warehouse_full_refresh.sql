{include refreshed_layers}
SELECT 'bronze' AS layer, 'job_postings' AS object_name, count(*) AS row_count FROM all_job_postings
UNION ALL SELECT 'bronze', 'benefits', count(*) FROM all_benefits
UNION ALL SELECT 'bronze', 'employee_counts', count(*) FROM all_employee_counts
UNION ALL SELECT 'bronze', 'job_skills', count(*) FROM all_job_skills
UNION ALL SELECT 'bronze', 'companies', count(*) FROM all_companies
UNION ALL SELECT 'bronze', 'company_industries', count(*) FROM all_company_industries
UNION ALL SELECT 'bronze', 'company_specialities', count(*) FROM all_company_specialities
UNION ALL SELECT 'bronze', 'job_industries', count(*) FROM all_job_industries
UNION ALL SELECT 'silver', 'job_postings', count(*) FROM clean_job_postings
UNION ALL SELECT 'silver', 'benefits', count(*) FROM clean_benefits
UNION ALL SELECT 'silver', 'employee_counts', count(*) FROM clean_employee_counts
UNION ALL SELECT 'silver', 'job_skills', count(*) FROM clean_job_skills
UNION ALL SELECT 'silver', 'companies', count(*) FROM clean_companies
UNION ALL SELECT 'silver', 'company_industries', count(*) FROM clean_company_industries
UNION ALL SELECT 'silver', 'company_specialities', count(*) FROM clean_company_specialities
UNION ALL SELECT 'silver', 'job_industries', count(*) FROM clean_job_industries
UNION ALL SELECT 'gold', 'dim_companies', count(*) FROM employers
UNION ALL SELECT 'gold', 'dim_jobs', count(*) FROM clean_job_postings
UNION ALL SELECT 'gold', 'fact_job_postings', count(*) FROM posting_facts
UNION ALL SELECT 'gold', 'fact_job_industries', count(*) FROM industry_facts

-- The start of a statement: every layer once the staged files are loaded.
WITH all_job_postings AS (
    SELECT * FROM job_postings
    UNION ALL SELECT * EXCLUDE (file_path) FROM bronze_job_postings
), all_benefits AS (
    SELECT * FROM benefits
    UNION ALL SELECT * EXCLUDE (file_path) FROM bronze_benefits
), all_employee_counts AS (
    SELECT * FROM employee_counts
    UNION ALL SELECT * EXCLUDE (file_path) FROM bronze_employee_counts
), all_job_skills AS (
    SELECT * FROM job_skills
    UNION ALL SELECT * EXCLUDE (file_path) FROM bronze_job_skills
), all_companies AS (
    SELECT * FROM companies
    UNION ALL SELECT data FROM staged_json_elements WHERE target_table = 'companies'
), all_company_industries AS (
    SELECT * FROM company_industries
    UNION ALL SELECT data FROM staged_json_elements WHERE target_table = 'company_industries'
), all_company_specialities AS (
    SELECT * FROM company_specialities
    UNION ALL SELECT data FROM staged_json_elements WHERE target_table = 'company_specialities'
), all_job_industries AS (
    SELECT * FROM job_industries
    UNION ALL SELECT data FROM staged_json_elements WHERE target_table = 'job_industries'
), clean_job_postings AS (
    WITH job_postings AS (FROM all_job_postings) {include silver_job_postings}
), clean_benefits AS (
    WITH benefits AS (FROM all_benefits) {include silver_benefits}
), clean_employee_counts AS (
    WITH employee_counts AS (FROM all_employee_counts) {include silver_employee_counts}
), clean_job_skills AS (
    WITH job_skills AS (FROM all_job_skills) {include silver_job_skills}
), clean_companies AS (
    WITH companies AS (FROM all_companies) {include silver_companies}
), clean_company_industries AS (
    WITH company_industries AS (FROM all_company_industries) {include silver_company_industries}
), clean_company_specialities AS (
    WITH company_specialities AS (FROM all_company_specialities) {include silver_company_specialities}
), clean_job_industries AS (
    WITH job_industries AS (FROM all_job_industries) {include silver_job_industries}
), employers AS (
    WITH silver_companies AS (FROM clean_companies) FROM ({include dim_companies})
), posting_facts AS (
    WITH silver_job_postings AS (FROM clean_job_postings), dim_companies AS (FROM employers)
    {include fact_job_postings}
), industry_facts AS (
    WITH silver_job_industries AS (FROM clean_job_industries), fact_job_postings AS (FROM posting_facts)
    {include fact_job_industries}
)

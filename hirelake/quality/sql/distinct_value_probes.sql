WITH probed (probe, most, value, number) AS (
    SELECT 'fact_job_industries.industry_id', 20, industry_id::VARCHAR, industry_id FROM fact_job_industries
    UNION SELECT 'fact_job_postings.formatted_work_type', 20, formatted_work_type, NULL FROM fact_job_postings
    UNION SELECT 'fact_job_postings.company_size_label', 20, company_size_label, NULL FROM fact_job_postings
    UNION SELECT 'silver_job_postings.company_name', 10, company_name, NULL FROM silver_job_postings
    UNION SELECT 'silver_companies.company_name', 10, company_name, NULL FROM silver_companies
)
SELECT probe, (row_number() OVER in_order)::INTEGER AS position, value
FROM probed
WINDOW in_order AS (PARTITION BY probe ORDER BY number NULLS FIRST, value NULLS FIRST)
QUALIFY position <= most

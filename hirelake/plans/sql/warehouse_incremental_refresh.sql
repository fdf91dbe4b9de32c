{include refreshed_layers}
SELECT 'fact_job_postings' AS fact_name, {whole_number job_id} AS job_id, NULL::BIGINT AS industry_id, company_name,
    job_title, min_salary, med_salary, max_salary, views, original_listed_time, company_id, company_size_label,
    country, city
FROM posting_facts
UNION ALL BY NAME
SELECT 'fact_job_industries' AS fact_name, * FROM industry_facts

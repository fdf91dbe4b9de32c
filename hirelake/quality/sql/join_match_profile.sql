WITH links (child_table, parent_table) AS (
    SELECT unnest(['job_postings', 'employee_counts', 'company_industries', 'company_specialities']), 'companies'
    UNION ALL SELECT unnest(['benefits', 'job_skills', 'job_industries']), 'job_postings'
), ids (table_name, id) AS (
    SELECT 'job_postings', company_id FROM keyed_postings
    UNION ALL SELECT 'employee_counts', {whole_number company_id} FROM silver_employee_counts
    UNION ALL SELECT 'company_industries', company_id FROM silver_company_industries
    UNION ALL SELECT 'company_specialities', company_id FROM silver_company_specialities
    UNION ALL SELECT 'benefits', {whole_number job_id} FROM silver_benefits
    UNION ALL SELECT 'job_skills', {whole_number job_id} FROM silver_job_skills
    UNION ALL SELECT 'job_industries', job_id FROM silver_job_industries
), parents (parent_table, id, copies) AS (
    SELECT 'companies', company_id, count(*) FROM silver_companies GROUP BY ALL
    UNION ALL SELECT 'job_postings', job_key, count(*) FROM keyed_postings GROUP BY ALL
)
SELECT child_table, parent_table, count(table_name) AS child_rows,
    count(table_name) - count(id) AS no_id_rows,
    count(id) - count(copies) AS unmatched_rows,
    count(copies) AS matched_rows,
    count(*) FILTER (copies > 1) AS multiplied_rows,
    matched_rows / nullif(child_rows, 0) AS match_rate
FROM links
LEFT JOIN ids ON table_name = child_table
LEFT JOIN parents USING (parent_table, id)
GROUP BY child_table, parent_table

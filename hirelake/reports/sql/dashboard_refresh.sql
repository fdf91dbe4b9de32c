WITH bars (panel, industry_id, label, value) AS (
    SELECT 'top_titles', industry_id, job_title, nb_offres::DOUBLE FROM top_titles
    UNION ALL SELECT 'top_paid_titles', * FROM top_paid_titles
    UNION ALL SELECT 'postings_by_company_size', NULL, * FROM postings_by_company_size
    UNION ALL SELECT 'postings_by_company_industry', NULL, * FROM postings_by_company_industry
    UNION ALL SELECT 'postings_by_work_type', NULL, * FROM postings_by_work_type
)
SELECT panel, (row_number() OVER in_order)::INTEGER AS position, industry_id, label, value
FROM bars
WINDOW in_order AS (PARTITION BY panel ORDER BY round(value, 4) DESC, industry_id NULLS LAST, label NULLS LAST)

WITH hiring AS (
    SELECT company_id, count(*) AS posted, count(DISTINCT title) AS titled,
        first(title ORDER BY uses DESC, title) AS top_title,
        min(original_listed_time) AS first_listed, max(original_listed_time) AS last_listed
    FROM (SELECT *, count(*) OVER (PARTITION BY company_id, title) AS uses FROM keyed_postings)
    GROUP BY company_id
), sizes AS (
    SELECT company_id, first(employee_count ORDER BY time_recorded DESC, employee_count DESC) AS employee_count
    FROM dated_headcounts
    GROUP BY company_id
)
SELECT company_id, coalesce(posted, 0) AS postings, coalesce(titled, 0) AS titles, top_title, first_listed,
    last_listed, employee_count, 100 * postings / nullif(employee_count, 0) AS postings_per_100_employees
FROM (SELECT DISTINCT company_id FROM silver_companies WHERE company_id IS NOT NULL)
LEFT JOIN hiring USING (company_id)
LEFT JOIN sizes USING (company_id)

WITH RECURSIVE records AS (
    SELECT company_id, nullif({folded url}, '') AS url, nullif({folded company_name}, '') AS name,
        nullif({folded city}, '') AS city
    FROM silver_companies
    WHERE company_id IS NOT NULL
), links AS (
    SELECT a.company_id AS near, b.company_id AS far FROM records AS a JOIN records AS b USING (url)
    UNION
    SELECT a.company_id, b.company_id FROM records AS a JOIN records AS b USING (name, city)
), reached AS (
    SELECT company_id, company_id AS near FROM records
    UNION
    SELECT company_id, far FROM reached JOIN links USING (near)
)
SELECT company_id, min(near) AS group_id, count(DISTINCT near) AS group_size
FROM reached
GROUP BY company_id

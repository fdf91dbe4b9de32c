WITH elements (table_name, data, taken) AS (
    SELECT 'companies', data,
        ['company_id', 'name', 'description', 'company_size', 'state', 'country', 'city', 'zip_code', 'address', 'url']
    FROM companies
    UNION ALL SELECT 'company_industries', data, ['company_id', 'industry'] FROM company_industries
    UNION ALL SELECT 'company_specialities', data, ['company_id', 'speciality'] FROM company_specialities
    UNION ALL SELECT 'job_industries', data, ['job_id', 'industry_id'] FROM job_industries
), members AS (
    SELECT *, unnest(CASE WHEN json_type(valid) = 'OBJECT' THEN json_keys(valid) ELSE [NULL] END) AS field_name
    FROM (SELECT *, CASE WHEN json_valid(data) THEN data END AS valid FROM elements)
)
SELECT table_name, field_name,
    CASE
        WHEN kind IS NULL THEN 'not_object'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    count(*) AS row_count,
    list_contains(taken, field_name) IS TRUE AS used_in_silver
FROM (SELECT *, json_type(valid, '/' || field_name) AS kind FROM members)
GROUP BY ALL

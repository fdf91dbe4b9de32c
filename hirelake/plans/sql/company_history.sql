WITH deliveries AS (
    SELECT data, TIMESTAMP '1970-01-01' AS valid_from FROM companies
    UNION ALL SELECT data, modified_at FROM staged_json_elements WHERE target_table = 'companies'
), observations AS (
    SELECT {whole_field company_id} AS company_id, {field name} AS company_name,
        TRY_CAST({whole_field company_size} AS INTEGER) AS company_size,
        {field country} AS country, {field city} AS city, valid_from
    FROM deliveries
), winners AS (
    SELECT *, json_array(company_name, company_size, country, city)::VARCHAR AS state
    FROM observations
    WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY company_id, valid_from
        ORDER BY company_name DESC NULLS LAST, company_size DESC NULLS LAST,
            country DESC NULLS LAST, city DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM winners
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY company_id ORDER BY valid_from)
)
SELECT company_id, (row_number() OVER in_order)::INTEGER AS version, company_name, company_size, country, city,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY company_id ORDER BY valid_from)

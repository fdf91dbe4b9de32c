SELECT {whole_field company_id} AS company_id,
    {field name} AS company_name,
    {field description} AS description,
    TRY_CAST({whole_field company_size} AS INTEGER) AS company_size,
    {field state} AS state,
    {field country} AS country,
    {field city} AS city,
    {field zip_code} AS zip_code,
    {field address} AS address,
    {field url} AS url
FROM companies

SELECT {whole_field company_id} AS company_id, {field industry} AS industry
FROM company_industries

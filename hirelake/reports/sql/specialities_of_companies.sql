SELECT DISTINCT company_id, {folded speciality} AS speciality
FROM silver_company_specialities
WHERE company_id IS NOT NULL AND {folded speciality} <> ''

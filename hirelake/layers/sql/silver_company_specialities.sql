SELECT {whole_field company_id} AS company_id, {field speciality} AS speciality
FROM company_specialities

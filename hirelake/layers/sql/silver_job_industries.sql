SELECT {whole_field job_id} AS job_id, {whole_field industry_id} AS industry_id
FROM job_industries

SELECT {whole_number job_id} AS job_key, benefit_type, bool_or(inferred IS FALSE) AS stated
FROM silver_benefits
WHERE job_key IS NOT NULL
GROUP BY ALL

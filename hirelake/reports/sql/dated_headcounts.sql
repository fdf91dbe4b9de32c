SELECT * REPLACE ({whole_number company_id} AS company_id)
FROM silver_employee_counts
WHERE {whole_number company_id} IS NOT NULL AND time_recorded IS NOT NULL

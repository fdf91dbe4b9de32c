SELECT job_id, {flag inferred} AS inferred, type AS benefit_type
FROM benefits
WHERE type IS NOT NULL

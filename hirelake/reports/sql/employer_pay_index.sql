WITH RECURSIVE offers AS (
    SELECT company_id, json_array({folded title}, currency)::VARCHAR AS job_role, ln(annual_pay) AS log_pay
    FROM paid_postings
    WHERE company_id IS NOT NULL
), fitted AS (
    SELECT *, 0 AS passes, 0::DOUBLE AS effect FROM offers
    UNION ALL
    SELECT company_id, job_role, log_pay, passes + 1,
        sum(log_pay - role_effect) OVER company / (count(*) OVER company + 5)
    FROM (
        SELECT *, avg(log_pay - effect) OVER (PARTITION BY job_role) AS role_effect FROM fitted WHERE passes < 10
    )
    WINDOW company AS (PARTITION BY company_id)
)
SELECT company_id, count(*) AS postings, exp(any_value(effect)) AS pay_index
FROM fitted
WHERE passes = 10
GROUP BY company_id

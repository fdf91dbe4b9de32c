WITH means AS (
    SELECT industry_id, currency, title AS job_title, count(*) AS postings, avg(annual_pay) AS avg_annual_pay
    FROM paid_postings
    JOIN industries_of_jobs USING (job_key)
    GROUP BY ALL
)
SELECT *, (row_number() OVER best_first)::INTEGER AS position
FROM means
WINDOW best_first AS (PARTITION BY industry_id, currency ORDER BY round(avg_annual_pay, 4) DESC, job_title)
QUALIFY position <= 10

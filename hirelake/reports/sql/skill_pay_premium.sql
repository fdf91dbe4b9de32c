SELECT skill_abr, currency, count(*) AS postings, median(annual_pay) AS median_pay, market_median,
    median(annual_pay) / market_median AS pay_ratio
FROM (SELECT *, median(annual_pay) OVER (PARTITION BY currency) AS market_median FROM paid_postings)
JOIN skills_of_jobs USING (job_key)
GROUP BY skill_abr, currency, market_median

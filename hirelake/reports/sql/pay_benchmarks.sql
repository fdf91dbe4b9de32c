SELECT {folded title} AS job_title, currency, count(*) AS postings,
    quantile_cont(annual_pay, 0.25) AS p25_pay,
    quantile_cont(annual_pay, 0.5) AS median_pay,
    quantile_cont(annual_pay, 0.75) AS p75_pay
FROM paid_postings
GROUP BY ALL

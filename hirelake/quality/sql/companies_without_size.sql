SELECT count(*) AS total, count(*) - count(company_size) AS without_size,
    without_size / nullif(total, 0) AS missing_share
FROM silver_companies

SELECT date_trunc('month', original_listed_time)::DATE AS listing_month, company_size_label,
    count(*) AS postings, count({include annual_pay_of_row}) AS with_pay, with_pay / postings AS pay_share
FROM fact_job_postings
GROUP BY listing_month, company_size_label

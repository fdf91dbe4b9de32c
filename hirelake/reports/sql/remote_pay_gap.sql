SELECT {folded title} AS job_title, currency,
    count(*) FILTER (remote_allowed) AS remote_postings,
    median(annual_pay) FILTER (remote_allowed) AS remote_median,
    count(*) FILTER (remote_allowed IS NOT TRUE) AS other_postings,
    median(annual_pay) FILTER (remote_allowed IS NOT TRUE) AS other_median,
    remote_median / other_median AS pay_ratio
FROM paid_postings
GROUP BY job_title, currency
HAVING remote_postings > 0 AND other_postings > 0

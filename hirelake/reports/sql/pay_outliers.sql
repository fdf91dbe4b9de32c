SELECT job_id, title, currency, formatted_experience_level, annual_pay,
    median(annual_pay) OVER (PARTITION BY currency, formatted_experience_level) AS peer_median,
    CASE WHEN annual_pay > 5 * peer_median THEN 'high' WHEN annual_pay * 5 < peer_median THEN 'low' END
        AS direction
FROM paid_postings
QUALIFY direction IS NOT NULL

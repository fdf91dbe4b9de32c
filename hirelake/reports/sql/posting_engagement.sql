SELECT sponsored, remote_allowed, formatted_work_type, count(*) AS postings,
    count(*) FILTER (is_measured) AS measured_postings,
    coalesce(sum(views) FILTER (is_measured), 0)::BIGINT AS total_views,
    coalesce(sum(applies) FILTER (is_measured), 0)::BIGINT AS total_applies,
    avg(views) FILTER (is_measured) AS avg_views,
    total_applies / nullif(total_views, 0) AS apply_rate
FROM (SELECT *, views > 0 AND applies >= 0 AS is_measured FROM silver_job_postings)
GROUP BY sponsored, remote_allowed, formatted_work_type

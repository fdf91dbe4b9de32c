WITH delivered AS (
    WITH job_postings AS (FROM bronze_job_postings) {include silver_job_postings}
), facts AS (
    SELECT *, false AS is_added FROM fact_job_postings
    UNION ALL SELECT *, true FROM (WITH silver_job_postings AS (FROM delivered) {include fact_job_postings})
)
SELECT date_trunc('month', original_listed_time)::DATE AS listing_month,
    count(*) FILTER (NOT is_added) AS rows_before,
    count(*) FILTER (is_added) AS rows_added,
    count(*) AS rows_after,
    coalesce(sum(views), 0)::BIGINT AS total_views
FROM facts
GROUP BY ALL

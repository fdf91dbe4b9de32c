SELECT location, count(*) AS postings, count(DISTINCT company_id) AS employers,
    count(*) FILTER (remote_allowed) / count(*) AS remote_share,
    count(*) / sum(count(*)) OVER () AS market_share,
    first(job_title ORDER BY uses DESC, job_title) AS top_title
FROM (
    SELECT *, {folded title} AS job_title, count(*) OVER (PARTITION BY location, {folded title}) AS uses
    FROM keyed_postings
)
GROUP BY location

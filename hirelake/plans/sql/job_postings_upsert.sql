WITH versions AS (
    SELECT * FROM job_postings
    UNION ALL SELECT * EXCLUDE (file_path) FROM bronze_job_postings
), typed AS (
    SELECT {whole_number job_id} AS job_id, {instant listed_time} AS listed_time,
        {whole_number views} AS views, {whole_number applies} AS applies, title, company_name
    FROM (WITH job_postings AS (FROM versions) {include posting_outcomes})
    WHERE outcome = 'kept'
)
SELECT *
FROM typed
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY listed_time DESC NULLS LAST, views DESC NULLS LAST, applies DESC NULLS LAST,
        title DESC, company_name DESC
) = 1

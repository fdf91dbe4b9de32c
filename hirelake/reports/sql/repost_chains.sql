WITH jobs AS (
    SELECT company_id, {folded title} AS job_title, location, job_key, min(original_listed_time) AS listed
    FROM keyed_postings
    WHERE job_key IS NOT NULL AND company_id IS NOT NULL AND original_listed_time IS NOT NULL
    GROUP BY ALL
), pauses AS (
    SELECT *, listed > lag(listed) OVER in_order + INTERVAL 720 HOUR AS breaks
    FROM jobs
    WINDOW in_order AS (PARTITION BY company_id, job_title, location ORDER BY listed, job_key)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY company_id, job_title, location ORDER BY listed) AS chain
    FROM pauses
)
SELECT company_id, job_title, location, min(listed) AS first_listed, max(listed) AS last_listed, count(*) AS jobs,
    first(job_key ORDER BY listed, job_key) AS first_job_id
FROM numbered
GROUP BY company_id, job_title, location, chain
HAVING count(*) >= 2

WITH tags AS (
    SELECT DISTINCT job_key, date_trunc('month', original_listed_time)::DATE AS listing_month, skill_abr
    FROM keyed_postings
    JOIN skills_of_jobs USING (job_key)
    WHERE original_listed_time IS NOT NULL
), totals AS (
    SELECT listing_month, count(DISTINCT job_key) AS tagged_jobs FROM tags GROUP BY listing_month
), shares AS (
    SELECT listing_month, skill_abr, count(job_key) AS jobs, count(job_key) / any_value(tagged_jobs) AS job_share
    FROM (FROM totals, (SELECT DISTINCT skill_abr FROM tags))
    LEFT JOIN tags USING (listing_month, skill_abr)
    GROUP BY listing_month, skill_abr
)
SELECT this.*, this.job_share - earlier.job_share AS share_change
FROM shares AS this
LEFT JOIN shares AS earlier
    ON earlier.skill_abr = this.skill_abr AND earlier.listing_month = this.listing_month - INTERVAL 1 MONTH
WHERE this.jobs > 0 OR earlier.jobs > 0

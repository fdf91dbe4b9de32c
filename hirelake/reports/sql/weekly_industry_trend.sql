WITH weeks AS (
    SELECT industry_id, date_trunc('week', original_listed_time)::DATE AS week_start,
        count(DISTINCT job_key) AS jobs
    FROM keyed_postings
    JOIN industries_of_jobs USING (job_key)
    WHERE original_listed_time IS NOT NULL
    GROUP BY ALL
)
SELECT this.industry_id, this.week_start, this.jobs,
    coalesce(max(recent.jobs) FILTER (recent.week_start = this.week_start - 7), 0) AS previous_jobs,
    (this.jobs - previous_jobs) / nullif(previous_jobs, 0) AS growth,
    sum(recent.jobs) / 4 AS four_week_mean
FROM weeks AS this
JOIN weeks AS recent
    ON recent.industry_id = this.industry_id AND recent.week_start BETWEEN this.week_start - 21 AND this.week_start
GROUP BY this.industry_id, this.week_start, this.jobs

WITH readings AS (
    SELECT * FROM dated_headcounts
    QUALIFY row_number() OVER (
        PARTITION BY company_id, time_recorded ORDER BY employee_count DESC, follower_count DESC
    ) = 1
), periods AS (
    SELECT *, lead(time_recorded) OVER (PARTITION BY company_id ORDER BY time_recorded) AS replaced_at
    FROM readings
)
SELECT job_id, p.company_id, original_listed_time, time_recorded, employee_count, follower_count
FROM keyed_postings AS p
LEFT JOIN periods
    ON p.company_id = periods.company_id
    AND original_listed_time >= time_recorded
    AND original_listed_time < coalesce(replaced_at, 'infinity')

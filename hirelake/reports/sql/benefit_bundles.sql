WITH RECURSIVE offers AS (
    SELECT *, count(DISTINCT job_key) OVER () AS all_jobs FROM benefits_of_jobs
), held AS (
    SELECT job_key, [benefit_type] AS members, all_jobs FROM offers
    UNION ALL
    SELECT job_key, list_append(members, benefit_type), held.all_jobs
    FROM held
    JOIN offers USING (job_key)
    WHERE benefit_type > members[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY members, benefit_type) >= held.all_jobs
)
SELECT array_to_string(members, '|') AS bundle, len(members)::INTEGER AS bundle_size, count(*) AS jobs,
    count(*) / all_jobs AS support
FROM held
WHERE len(members) >= 2
GROUP BY members, all_jobs

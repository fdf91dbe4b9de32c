WITH active AS (
    SELECT DISTINCT company_id,
        CASE WHEN year(original_listed_time) BETWEEN 1990 AND 2099
            THEN date_trunc('month', original_listed_time)::DATE END AS listing_month
    FROM keyed_postings
    WHERE company_id IS NOT NULL AND original_listed_time IS NOT NULL
), cohorts AS (
    SELECT company_id, min(listing_month) AS cohort_month FROM active GROUP BY company_id
), chances AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(listing_month) FROM active)) + 1)) AS later
    FROM cohorts
)
SELECT cohort_month, later::INT AS months_later, count(listing_month) AS employers,
    count(listing_month) / count(*) AS retention
FROM chances
LEFT JOIN active ON active.company_id = chances.company_id AND date_diff('month', cohort_month, listing_month) = later
GROUP BY cohort_month, later
UNION ALL
SELECT NULL, NULL, count(*), NULL FROM cohorts WHERE cohort_month IS NULL HAVING count(*) > 0

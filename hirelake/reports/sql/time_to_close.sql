WITH durations AS (
    SELECT formatted_experience_level,
        ((epoch_ms(finished) - epoch_ms(started)) // 86400000)::INTEGER AS days_open,
        (sum(count(*)) OVER (PARTITION BY formatted_experience_level ORDER BY days_open DESC))::BIGINT AS at_risk,
        count(closed_at) AS closed,
        count(*) - count(closed_at) AS expired
    FROM posting_lifetimes
    WHERE finished IS NOT NULL
    GROUP BY formatted_experience_level, days_open
)
SELECT *, product(1 - closed / at_risk) OVER so_far AS still_open_share
FROM durations
WINDOW so_far AS (PARTITION BY formatted_experience_level ORDER BY days_open)

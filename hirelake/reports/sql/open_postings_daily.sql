WITH days AS (
    SELECT formatted_work_type AS work_type, started::DATE AS calendar_day FROM posting_lifetimes
    UNION
    SELECT formatted_work_type, finished::DATE FROM posting_lifetimes WHERE finished IS NOT NULL
)
SELECT formatted_work_type, calendar_day,
    count(*) FILTER (started::DATE = calendar_day) AS opened,
    count(*) FILTER (finished::DATE = calendar_day) AS ended,
    count(*) FILTER (started::DATE <= calendar_day AND (finished::DATE <= calendar_day) IS NOT TRUE)
        AS open_at_day_end
FROM days
JOIN posting_lifetimes ON work_type IS NOT DISTINCT FROM formatted_work_type
GROUP BY ALL

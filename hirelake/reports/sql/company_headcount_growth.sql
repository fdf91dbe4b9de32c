WITH months AS (
    SELECT company_id, date_trunc('month', time_recorded)::DATE AS reading_month, employee_count, follower_count
    FROM dated_headcounts
    QUALIFY row_number() OVER (
        PARTITION BY company_id, reading_month ORDER BY time_recorded DESC, employee_count DESC, follower_count DESC
    ) = 1
)
SELECT *, lag(reading_month) OVER in_order AS previous_month,
    employee_count - lag(employee_count) OVER in_order AS employee_change,
    follower_count - lag(follower_count) OVER in_order AS follower_change,
    employee_change / nullif(lag(employee_count) OVER in_order, 0) AS employee_growth
FROM months
WINDOW in_order AS (PARTITION BY company_id ORDER BY reading_month)

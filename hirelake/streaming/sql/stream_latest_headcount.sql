SELECT company_id, time_recorded, employee_count, follower_count,
    count(*) OVER (PARTITION BY company_id) AS readings
FROM dated_headcounts
QUALIFY row_number() OVER (
    PARTITION BY company_id ORDER BY time_recorded DESC, employee_count DESC, follower_count DESC
) = 1

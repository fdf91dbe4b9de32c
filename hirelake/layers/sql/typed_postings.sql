SELECT *
    EXCLUDE (listed_time, expiry, closed_time, job_posting_url, application_url, application_type,
        posting_domain, skills_desc)
    REPLACE (
        {number min_salary} AS min_salary,
        {number med_salary} AS med_salary,
        {number max_salary} AS max_salary,
        {whole_number applies} AS applies,
        {whole_number views} AS views,
        {instant original_listed_time} AS original_listed_time,
        CASE remote_allowed WHEN '1' THEN true WHEN '0' THEN false END AS remote_allowed,
        {flag sponsored} AS sponsored
    )
FROM ({include posting_outcomes})

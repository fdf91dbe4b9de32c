SELECT grouping(company_size_label, formatted_work_type, formatted_experience_level)::INTEGER AS rolled_up,
    company_size_label, formatted_work_type, formatted_experience_level,
    count(*) AS nb_offres,
    count(*) FILTER (remote_allowed) AS remote_postings,
    count(DISTINCT company_id) AS employers,
    coalesce(sum(views), 0)::BIGINT AS total_views
FROM fact_job_postings
GROUP BY CUBE (company_size_label, formatted_work_type, formatted_experience_level)
HAVING count(*) > 0

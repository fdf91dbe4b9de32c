SELECT job_id, title, location,
    (SELECT coalesce(string_agg(skill_abr, '|' ORDER BY skill_abr), '')
        FROM skills_of_jobs WHERE job_key = p.job_key) AS skills,
    (SELECT coalesce(string_agg(benefit_type, '|' ORDER BY benefit_type), '')
        FROM benefits_of_jobs WHERE job_key = p.job_key) AS benefits,
    (SELECT coalesce(string_agg(industry_id, '|' ORDER BY industry_id), '')
        FROM industries_of_jobs WHERE job_key = p.job_key) AS industry_ids
FROM keyed_postings AS p

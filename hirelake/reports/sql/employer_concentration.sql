WITH shares AS (
    SELECT industry_id, company_id, count(DISTINCT job_key) AS held,
        held / sum(held) OVER (PARTITION BY industry_id) AS share
    FROM keyed_postings
    JOIN industries_of_jobs USING (job_key)
    WHERE company_id IS NOT NULL
    GROUP BY industry_id, company_id
)
SELECT industry_id, sum(held)::BIGINT AS jobs, count(*) AS employers,
    first(company_id ORDER BY held DESC, company_id) AS top_company_id,
    max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY industry_id

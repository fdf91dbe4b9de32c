WITH spellings AS (
    SELECT company_name, {whole_number company_name} AS as_id, count(*) AS postings
    FROM silver_job_postings
    GROUP BY ALL
), found AS (
    SELECT *, (
        SELECT coalesce(list(DISTINCT c.company_id), [])
        FROM silver_companies AS c
        WHERE c.company_id IS NOT NULL AND CASE
            WHEN as_id IS NOT NULL THEN c.company_id = as_id
            ELSE {folded c.company_name} = nullif({folded spellings.company_name}, '')
        END
    ) AS ids
    FROM spellings
)
SELECT company_name, CASE WHEN len(ids) = 1 THEN ids[1] END AS company_id,
    CASE
        WHEN len(ids) = 0 THEN 'none'
        WHEN as_id IS NOT NULL THEN 'id'
        WHEN len(ids) = 1 THEN 'name'
        ELSE 'ambiguous'
    END AS match_method,
    postings
FROM found

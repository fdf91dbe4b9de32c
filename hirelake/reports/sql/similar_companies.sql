WITH claims AS (
    SELECT *, count(*) OVER (PARTITION BY company_id) AS size FROM specialities_of_companies
)
SELECT a.company_id AS company_a, b.company_id AS company_b, count(*) AS shared_specialities,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM claims AS a
JOIN claims AS b ON a.speciality = b.speciality AND a.company_id < b.company_id
GROUP BY a.company_id, b.company_id, a.size, b.size
HAVING shared_specialities >= 3 AND similarity >= 0.5

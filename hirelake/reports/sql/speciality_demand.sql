SELECT speciality, count(DISTINCT s.company_id) AS companies, count(DISTINCT p.company_id) AS hiring_companies,
    count(p.company_id) AS postings
FROM specialities_of_companies AS s
LEFT JOIN keyed_postings AS p ON s.company_id = p.company_id
GROUP BY speciality

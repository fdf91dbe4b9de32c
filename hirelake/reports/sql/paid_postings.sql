SELECT *,
    CASE WHEN med_salary > 0 THEN 'median' ELSE 'range' END AS pay_basis,
    {include annual_pay_of_row} AS annual_pay
FROM keyed_postings
WHERE annual_pay IS NOT NULL

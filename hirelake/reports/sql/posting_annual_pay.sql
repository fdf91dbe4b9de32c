SELECT job_id, title, currency, pay_basis, annual_pay
FROM paid_postings

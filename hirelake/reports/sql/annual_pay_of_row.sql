CASE WHEN med_salary > 0 THEN med_salary ELSE (min_salary + max_salary) / 2 END
    * CASE {folded pay_period}
        WHEN 'hourly' THEN 2080 WHEN 'weekly' THEN 52 WHEN 'monthly' THEN 12 WHEN 'yearly' THEN 1
    END

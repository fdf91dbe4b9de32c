WITH counted AS (
    SELECT 'job_postings' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_job_postings
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'benefits' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_benefits
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'employee_counts' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_employee_counts
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'job_skills' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_job_skills
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'companies' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_companies
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'company_industries' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_company_industries
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'company_specialities' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_company_specialities
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'job_industries' AS table_name, * FROM (UNPIVOT (
        SELECT {null_counts COLUMNS(*)} FROM silver_job_industries
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
    value[3] AS blank_count
FROM counted

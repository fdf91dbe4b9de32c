WITH records AS (
    SELECT 'job_postings' AS table_name, {whole_number job_id} AS record_id, outcome = 'kept' AS row_kept, [
        ('min_salary', min_salary, {number min_salary} IS NULL),
        ('med_salary', med_salary, {number med_salary} IS NULL),
        ('max_salary', max_salary, {number max_salary} IS NULL),
        ('applies', applies, {whole_number applies} IS NULL),
        ('views', views, {whole_number views} IS NULL),
        ('original_listed_time', original_listed_time, {instant original_listed_time} IS NULL),
        ('remote_allowed', remote_allowed, remote_allowed NOT IN ('0', '1')),
        ('sponsored', sponsored, {flag sponsored} IS NULL)] AS cells
    FROM posting_outcomes
    UNION ALL
    SELECT 'benefits', {whole_number job_id}, type IS NOT NULL, [('inferred', inferred, {flag inferred} IS NULL)]
    FROM benefits
    UNION ALL
    SELECT 'employee_counts', {whole_number company_id},
        ({whole_number employee_count} >= 0 AND {whole_number follower_count} >= 0) IS TRUE, [
        ('employee_count', employee_count, {whole_number employee_count} IS NULL),
        ('follower_count', follower_count, {whole_number follower_count} IS NULL),
        ('time_recorded', time_recorded, {instant time_recorded} IS NULL)]
    FROM employee_counts
    UNION ALL
    SELECT 'companies', {whole_field company_id}, true, [
        ('company_id', {field company_id}, {whole_field company_id} IS NULL),
        ('company_size', {field company_size}, TRY_CAST({whole_field company_size} AS INTEGER) IS NULL)]
    FROM companies
    UNION ALL
    SELECT 'company_industries', {whole_field company_id}, true, [
        ('company_id', {field company_id}, {whole_field company_id} IS NULL)]
    FROM company_industries
    UNION ALL
    SELECT 'company_specialities', {whole_field company_id}, true, [
        ('company_id', {field company_id}, {whole_field company_id} IS NULL)]
    FROM company_specialities
    UNION ALL
    SELECT 'job_industries', {whole_field job_id}, true, [
        ('job_id', {field job_id}, {whole_field job_id} IS NULL),
        ('industry_id', {field industry_id}, {whole_field industry_id} IS NULL)]
    FROM job_industries
)
SELECT table_name, cell[1] AS column_name, record_id, cell[2] AS raw_value, row_kept
FROM (SELECT *, unnest(cells) AS cell FROM records)
WHERE cell[2] IS NOT NULL AND cell[3]

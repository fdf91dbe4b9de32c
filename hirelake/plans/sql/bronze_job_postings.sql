SELECT file_path, cells[1] AS job_id, cells[2] AS company_name, cells[3] AS title, cells[4] AS description,
    cells[5] AS max_salary, cells[6] AS med_salary, cells[7] AS min_salary, cells[8] AS pay_period,
    cells[9] AS formatted_work_type, cells[10] AS location, cells[11] AS applies,
    cells[12] AS original_listed_time, cells[13] AS remote_allowed, cells[14] AS views,
    cells[15] AS job_posting_url, cells[16] AS application_url, cells[17] AS application_type,
    cells[18] AS expiry, cells[19] AS closed_time, cells[20] AS formatted_experience_level,
    cells[21] AS skills_desc, cells[22] AS listed_time, cells[23] AS posting_domain, cells[24] AS sponsored,
    cells[25] AS work_type, cells[26] AS currency, cells[27] AS compensation_type
FROM staged_csv_records
WHERE target_table = 'job_postings' AND is_whole

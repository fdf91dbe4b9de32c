SELECT file_path, strlen(file_text) AS size_bytes, modified_at,
    CASE WHEN string_split(file_path, '/')[-1] IN (
        'job_postings.csv', 'benefits.csv', 'employee_counts.csv', 'job_skills.csv',
        'companies.json', 'company_industries.json', 'company_specialities.json', 'job_industries.json'
    ) THEN split_part(string_split(file_path, '/')[-1], '.', 1) END AS target_table
FROM stage_files

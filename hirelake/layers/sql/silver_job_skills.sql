SELECT * FROM job_skills

-- The published names of the company size codes.
WITH size_labels (company_size, label) AS (VALUES
    (0, 'Très petite (< 10)'),
    (1, 'Petite (10-50)'),
    (2, 'Petite-Moyenne (50-200)'),
    (3, 'Moyenne (200-500)'),
    (4, 'Grande (500-1000)'),
    (5, 'Très grande (1000-5000)'),
    (6, 'Énorme (5000-10000)'),
    (7, 'Géant (> 10000)')
)
SELECT company_id, coalesce(company_name, 'Unknown') AS company_name, description,
    coalesce(label, 'Non renseigné') AS company_size_label, country, city, url
FROM silver_companies
LEFT JOIN size_labels USING (company_size)

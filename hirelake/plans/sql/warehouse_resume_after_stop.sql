SELECT *, CASE layer WHEN 'gold' THEN 2 ELSE 1 END AS finished_in_run
FROM warehouse_full_refresh

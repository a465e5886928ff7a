SELECT totals.*, coalesce(adults, 0) AS adults
FROM (
    SELECT DATE '2024-06-15' AS period, coalesce(site_code, 'ALL') AS site_code, count(member_id) AS patients,
           count(*) FILTER (diabetes = 1) AS diabetes, count(*) FILTER (hypertension = 1) AS hypertension,
           count(*) FILTER (creatinine = 1) AS creatinine, count(*) FILTER (urinalysis = 1) AS urinalysis,
           count(*) FILTER (microalbumin = 1) AS microalbumin, count(*) FILTER (all_tests = 1) AS all_tests
    FROM sites LEFT JOIN {{chronic_screening}} USING (site_code)
    GROUP BY ROLLUP (site_code)
) totals
LEFT JOIN {{site_adults}} USING (site_code)

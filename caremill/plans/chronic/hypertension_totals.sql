SELECT DATE '2024-06-15' AS period, coalesce(site_code, 'ALL') AS site_code, count(member_id) AS patients,
       count(*) FILTER (covered = 1) AS covered, count(*) FILTER (admitted = 1) AS admitted,
       count(*) FILTER (emergency = 1) AS emergency, count(*) FILTER (admitted = 1 AND covered = 1) AS admitted_covered,
       count(*) FILTER (emergency = 1 AND covered = 1) AS emergency_covered,
       count(*) FILTER (admitted = 1 AND covered = 0) AS admitted_uncovered,
       count(*) FILTER (emergency = 1 AND covered = 0) AS emergency_uncovered
FROM sites LEFT JOIN {{hypertension_registry}} USING (site_code)
GROUP BY ROLLUP (site_code)

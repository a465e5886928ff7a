WITH placed AS (
    SELECT period, site_code, age_years AS age
    FROM {{roster_file_load}}
    WHERE site_code IS NOT NULL AND member_id IS NOT NULL
)
SELECT period, coalesce(site_code, 'ALL') AS site_code, 'M - F' AS sex, count(*) FILTER (age > 2) AS over_2,
       count(*) FILTER (age <= 4) AS up_to_4, count(*) FILTER (age BETWEEN 5 AND 19) AS from_5_to_19,
       count(*) FILTER (age BETWEEN 3 AND 15) AS from_3_to_15, count(*) FILTER (age > 12) AS over_12
FROM (FROM placed UNION ALL BY NAME SELECT DISTINCT period, sites.site_code FROM placed, sites WHERE is_main)
GROUP BY period, ROLLUP (site_code)

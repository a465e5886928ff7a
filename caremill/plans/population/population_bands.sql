WITH placed AS (
    SELECT period, site_code, 1 AS listed, sex, age_years AS age FROM {{roster_file_load}} WHERE site_code IS NOT NULL
), counted AS (
    FROM placed
    UNION ALL BY NAME
    SELECT DISTINCT period, sites.site_code FROM placed, sites WHERE is_main
)
SELECT * FROM {{band_counts}}

WITH records AS (FROM {{roster_file_load}}), counted AS (
    SELECT period, site_code, 1 AS listed, sex, age_years AS age
    FROM records r
    WHERE period = '2024-06-15' AND site_code IS NOT NULL
      AND NOT EXISTS (FROM records b WHERE b.period = '2024-05-15' AND b.member_id = r.member_id)
    UNION ALL BY NAME
    SELECT DATE '2024-06-15' AS period, site_code FROM sites WHERE is_main
)
SELECT * FROM {{band_counts}}

WITH wide AS (
    SELECT period, coalesce(site_code, 'ALL') AS site_code,
           count(*) FILTER (years BETWEEN 5 AND 19) AS "5..19", count(*) FILTER (years = 1) AS "=1",
           count(*) FILTER (years > 64) AS ">64", count(*) FILTER (years < 18) AS "<18",
           count(*) FILTER (years <= 4) AS "<=4", count(*) FILTER (years >= 18 AND sex = 'F') AS ">=18 F",
           count(*) FILTER (years < 5 AND sex = 'M') AS "<5 M"
    FROM (
        SELECT * FROM {{main_listings}} WHERE member_id IS NOT NULL
        UNION ALL BY NAME
        SELECT period, site_code FROM (SELECT DISTINCT period FROM members), sites WHERE is_main
    )
    GROUP BY period, ROLLUP (site_code)
)
SELECT * FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (period, site_code)) INTO NAME request VALUE population)

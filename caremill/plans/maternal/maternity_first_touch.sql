SELECT period, coalesce(site_code, 'ALL') AS site_code, count(*) AS patients
FROM (
    SELECT * FROM {{classified_encounters}}
    WHERE ts IS NOT NULL AND member_id IS NOT NULL
      AND service_code IN ('70100', '7000075', '70101', '7000076', '50380', '50382', '7000077')
    QUALIFY row_number() OVER (PARTITION BY period, member_id ORDER BY ts, encounter_id) = 1
)
WHERE is_main IS NOT NULL
GROUP BY period, ROLLUP (site_code)

WITH listed AS (FROM {{main_listings}}), counts AS (
    SELECT period, coalesce(site_code, 'ALL') AS site_code, visit_class, count(*) AS visits
    FROM {{classified_encounters}}
    WHERE ts IS NOT NULL AND is_main
    GROUP BY period, visit_class, ROLLUP (site_code)
), dated AS (
    SELECT *, (SELECT max(m.period) FROM listed m WHERE m.period IN (c.period, c.period - INTERVAL 1 MONTH))
        AS roster_period
    FROM counts c
)
SELECT dated.*, coalesce(enrolled, 0) AS population, 1000 * visits / enrolled AS per_thousand
FROM dated
LEFT JOIN (SELECT period AS roster_period, coalesce(site_code, 'ALL') AS site_code, count(*) AS enrolled
           FROM listed GROUP BY period, ROLLUP (site_code)) USING (roster_period, site_code)
